"""Operators and domain functions on small hand-built rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ladderscope.functions import domain
from ladderscope.operators.dedup import latest_per_bucket, latest_per_key
from ladderscope.operators.joins import day_band, interval_days, previous_period_join
from ladderscope.operators.ranking import top_k_per_group
from ladderscope.operators.reshape import mirror_sides, unpivot_present
from ladderscope.operators.windows import counter_delta, pool_share


def test_latest_per_key_keeps_the_newest_row_of_every_key(spark):
    rng = random.Random(7)
    # one hot key holding most rows, NULL keys, and exact copies
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]), rng.randint(0, 50), i) for i in range(400)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k string, ts int, id int")
    got = {r.k: (r.ts, r.id) for r in latest_per_key(df, ["k"], [F.col("ts").desc(), F.col("id").desc()]).collect()}
    want = {}
    for k, ts, i in rows:
        if k not in want or (ts, i) > want[k]:
            want[k] = (ts, i)
    assert got == want


def test_latest_per_bucket_keeps_real_timestamps(spark):
    t = dt.datetime(2025, 1, 1, 10, 0)
    rows = [("x", t), ("x", t + dt.timedelta(hours=5)), ("x", t + dt.timedelta(days=1)), ("y", t)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sorted((r.k, r.ts) for r in latest_per_bucket(df, ["k"], "ts", "day").collect())
    assert got == [("x", t + dt.timedelta(hours=5)), ("x", t + dt.timedelta(days=1)), ("y", t)]


def test_counter_delta_credits_resets_with_the_whole_value(spark):
    values = [10, 14, 3, 3, None, 8]
    df = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "k string, i int, c int")
    got = [r.d for r in counter_delta(df, ["k"], ["i"], F.col("c"), "d").orderBy("i").collect()]
    assert got == [10, 4, 3, 0, None, 8]


def test_pool_share_sums_the_pool(spark):
    df = spark.createDataFrame([("p", 1, 2), ("p", 3, 4), ("q", 5, 5)], "p string, w int, g int")
    got = sorted((r.p, r.w, r.pool_wins, r.pool_games) for r in pool_share(df, ["p"], "w", "g").collect())
    assert got == [("p", 1, 4, 6), ("p", 3, 4, 6), ("q", 5, 5, 5)]


def test_previous_period_join_drops_gaps(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 12), ("a", 4, 20), ("b", 2, 5)], "k string, p int, v int")
    got = sorted((r.k, r.p, r.v, r.v_prev) for r in previous_period_join(df, ["k"], "p", ["v"]).collect())
    assert got == [("a", 2, 12, 10)]


def test_interval_days_is_half_open(spark):
    d = dt.date(2025, 3, 1)
    df = spark.createDataFrame([("s", d, d + dt.timedelta(days=3)), ("e", d, d), ("n", None, d)], "k string, a date, b date")
    got = sorted((r.k, r.day) for r in interval_days(df, F.col("a"), F.col("b")).collect())
    assert got == [("s", d), ("s", d + dt.timedelta(days=1)), ("s", d + dt.timedelta(days=2))]


def test_day_band_labels_pre_and_post(spark):
    d = dt.date(2025, 3, 10)
    df = spark.createDataFrame([("v", d), ("none", None)], "v string, r date")
    rows = day_band(df, F.col("r"), 2).collect()
    got = sorted((r.day, r.phase) for r in rows)
    assert got == [
        (d - dt.timedelta(days=2), "pre"),
        (d - dt.timedelta(days=1), "pre"),
        (d, "post"),
        (d + dt.timedelta(days=1), "post"),
    ]


def test_top_k_per_group(spark):
    rows = [(g, i) for g in "xy" for i in range(10)]
    df = spark.createDataFrame(rows, "g string, i int")
    got = sorted((r.g, r.i, r.rank) for r in top_k_per_group(df, ["g"], [F.col("i").desc()], 3).collect())
    assert got == sorted((g, 9 - j, j + 1) for g in "xy" for j in range(3))


def test_mirror_sides_and_unpivot(spark):
    df = spark.createDataFrame([(1, "P", "T", 2, 1)], "m int, ra string, rb string, sa int, sb int")
    sides = mirror_sides(df, ["m"], [("ra", "rb", "race", "versus_race"), ("sa", "sb", "score", "opponent_score")])
    assert sorted(tuple(r) for r in sides.collect()) == [(1, "P", 2, "T", 1), (1, "T", 1, "P", 2)]
    wide = spark.createDataFrame([("p", "2025-01-01", None)], "id string, us string, eu string")
    long = unpivot_present(wide, ["id"], {"us": "US", "eu": "EU"}, "region", "ts")
    assert [tuple(r) for r in long.collect()] == [("p", "US", "2025-01-01")]


def _wilson_py(w, n, sign):
    p = w / n
    c = p + 1.92 / n
    h = 1.96 * math.sqrt(p * (1 - p) / n + 0.96 / (n * n))
    return (c + sign * h) / (1 + 3.84 / n)


def test_domain_functions_match_their_formulas(spark):
    rows = [(0, 10), (5, 10), (10, 10), (3, 0), (7, None), (1234, 2400)]
    df = spark.createDataFrame(rows, "w int, n int")
    got = df.select(
        "w", "n", domain.wilson_low("w", "n").alias("lo"), domain.wilson_high("w", "n").alias("hi")
    ).collect()
    for r in got:
        if not r.n:
            assert r.lo is None and r.hi is None
        else:
            assert math.isclose(r.lo, _wilson_py(r.w, r.n, -1), rel_tol=1e-12, abs_tol=1e-15)
            assert math.isclose(r.hi, _wilson_py(r.w, r.n, 1), rel_tol=1e-12)
    # unclamped: no wins out of ten still has a slightly negative lower bound
    assert got[0].lo < 0
    codes = spark.createDataFrame([(i,) for i in [-1, 0, 3, 6, 7, None]], "c int")
    names = [r.l for r in codes.select(domain.league_name("c").alias("l")).collect()]
    assert names == [None, "BRONZE", "PLATINUM", "GRANDMASTER", None, None]
    races = spark.createDataFrame([(t,) for t in ["zerg", "2", "5", None, "Random"]], "t string")
    assert [r.r for r in races.select(domain.race_name("t").alias("r")).collect()] == [
        "ZERG", "PROTOSS", None, None, "RANDOM"
    ]
    uids = spark.createDataFrame([(u,) for u in ["1-S2-1-1.1", "2-S2-1-1.3", "1-S2-1-1", "x.5"]], "u string")
    assert [r.r for r in uids.select(domain.race_from_uid("u").alias("r")).collect()] == ["TERRAN", "ZERG", None, None]


def test_rates_differ_is_a_strict_pooled_z_test(spark):
    rows = [(50, 100, 70, 100), (50, 100, 52, 100), (0, 0, 1, 2)]
    df = spark.createDataFrame(rows, "w1 int, n1 int, w2 int, n2 int")
    got = [r.d for r in df.select(domain.rates_differ("w1", "n1", "w2", "n2").alias("d")).collect()]
    assert got == [True, False, None]


def test_sql_functions_agree_with_columns(spark):
    domain.register_sql_functions(spark)
    df = spark.createDataFrame([(3, 10)], "w int, n int")
    df.createOrReplaceTempView("wilson_probe")
    sql = spark.sql("SELECT wilson_low(w, n) AS lo, wilson_high(w, n) AS hi, league_name(5) AS l FROM wilson_probe").first()
    col = df.select(domain.wilson_low("w", "n").alias("lo"), domain.wilson_high("w", "n").alias("hi")).first()
    assert math.isclose(sql.lo, col.lo) and math.isclose(sql.hi, col.hi) and sql.l == "MASTER"
