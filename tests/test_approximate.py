"""Approximate variants stay within their stated error of the exact queries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ladderscope import queries
from ladderscope.pipeline import Inputs
from ladderscope.plans.analyses import _team_month_gains

GROUP = ["month", "region", "league", "race"]


def test_approx_active_characters_is_close_to_the_exact_count(spark, sf001):
    keys = ["date", "region", "league_group", "race"]
    exact = queries.population_trend(spark, sf001).select(*keys, "active_characters").alias("e")
    approx = queries.approx_active_characters(spark, sf001).alias("a")
    # NULL league groups are groups too, so match keys null-safely
    on = [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    rows = exact.join(approx, on, "full").select("active_characters", "active_characters_est").collect()
    assert rows
    for r in rows:
        assert r.active_characters is not None and r.active_characters_est is not None
        assert abs(r.active_characters_est - r.active_characters) <= max(1.0, 0.05 * r.active_characters)


def test_approx_climb_quartiles_pick_group_values_near_the_exact_rank(spark, sf001):
    values = {}
    gains = _team_month_gains(Inputs(spark, sf001).team_snapshots(), 10)
    for r in gains.groupBy(*GROUP).agg(F.sort_array(F.collect_list("value")).alias("v")).collect():
        values[tuple(r[c] for c in GROUP)] = r.v
    approx = queries.approx_climb_quartiles(spark, sf001).collect()
    assert len(approx) == len(values)
    for r in approx:
        xs = values[tuple(r[c] for c in GROUP)]
        assert r.teams == len(xs)
        for q, est in [(0.25, r.gain_p25_est), (0.5, r.gain_p50_est), (0.75, r.gain_p75_est)]:
            ranks = [i for i, x in enumerate(xs) if x == est]
            assert ranks, (est, xs)
            target = q * (len(xs) - 1)
            assert min(abs(i - target) for i in ranks) <= 1 + math.ceil(len(xs) / 10000)
