"""Match-level balance and sort orders against plain Python. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from ladderscope.operators.ranking import sort_orders
from ladderscope.plans import ladder_matches as M

SIDE = "struct<character_id:bigint,decision:string,team:struct<legacy_uid:string,rating:int>>"
MATCHES = f"match_id bigint, match_type string, match_date timestamp, ingest_ts timestamp, _file string, participants array<{SIDE}>"
DAY = dt.date(2026, 5, 1)


def _match(n: int, day: int, one: tuple, two: tuple | None, fetched: int = 0, kind: str = "_1V1") -> tuple:
    at = dt.datetime(2026, 5, 1, 12, tzinfo=dt.UTC) + dt.timedelta(days=day)
    sides = [(i, decision, (uid, rating)) for i, (uid, decision, rating) in enumerate(filter(None, (one, two)))]
    return (n, kind, at, at + dt.timedelta(hours=fetched), f"f{fetched}", sides)


def _random_matches(count: int) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for n in range(count):
        uids = [f"{rng.choice('abc')}.{rng.choice('12345')}" for _ in range(2)]
        ratings = [rng.choice([None, *range(3000, 5000, 7)]) if rng.random() < 0.1 else rng.randint(3000, 5000) for _ in range(2)]
        chance = 1 / (1 + math.exp(-(0.3 + ((ratings[0] or 0) - (ratings[1] or 0)) / 400)))
        decisions = ("WIN", "LOSS") if rng.random() < chance else ("LOSS", "WIN")
        decisions = rng.choices([decisions, ("TIE", "TIE"), (None, "WIN")], [20, 1, 1])[0]
        one, two = zip(uids, decisions, ratings)
        rows.append(_match(n, rng.randint(-20, 20), one, two if rng.random() < 0.97 else None))
        if n % 5 == 0:
            rows += [rows[-1], _match(n, 0, two, one, fetched=-1)]
    return rows


RACES = {"1": "T", "2": "P", "3": "Z", "4": "R"}


def _sides(rows: list[tuple]) -> list[tuple]:
    """(uid, day, matchup, decision, rating, other decision, other rating) of both sides of each match."""
    latest = {}
    for row in rows:
        latest[row[0]] = max(latest.get(row[0], row), row, key=lambda r: (r[3], r[4]))
    out = []
    for row in latest.values():
        if len(row[5]) != 2:
            continue
        one, two = ((team[0], RACES.get(team[0][-1]), decision, team[1]) for _, decision, team in row[5])
        if one[1] and two[1] and one[1] != two[1]:
            out += [(a[0], row[2].date(), f"{a[1]}v{b[1]}", a[2], a[3], b[2], b[3]) for a, b in ((one, two), (two, one))]
    return out


def test_patch_effect_looks_up_the_latest_snapshot_of_every_side(spark):
    rows = _random_matches(1500)
    rng = random.Random(5)
    # several teams may share a uid and a day; some uids have no snapshot, or only late ones
    snapshots = [
        (team, f"{rng.choice('ab')}.{rng.choice('1234')}", DAY + dt.timedelta(days=rng.randint(-15, 20)), rng.choice(["EU", "US"]), rng.choice(["MASTER", None]))
        for team in range(60)
    ]
    releases = [(1, "EU", "5.1", dt.datetime(2026, 5, 2, 9, tzinfo=dt.UTC)), (2, "US", "5.1", dt.datetime(2026, 5, 4, tzinfo=dt.UTC))]
    sides = M.match_sides(spark.createDataFrame(rows, MATCHES))
    teams = spark.createDataFrame(snapshots, "team_id bigint, legacy_uid string, snapshot_date date, region string, league string")
    patches = spark.createDataFrame(releases, "patch_id bigint, region string, version string, release_ts timestamp")
    found = M.patch_effect_by_league(sides, teams, patches, days=10).collect()

    expected: dict[tuple, list[int]] = {}
    for uid, day, matchup, decision, *_ in _sides(rows):
        known = [(s[2], s[0], s[3], s[4]) for s in snapshots if s[1] == uid and s[2] <= day]
        if not known:
            continue
        region, league = max(known, key=lambda s: s[:2])[2:]
        for _, where, _, release in releases:
            offset = (day - release.date()).days
            if where == region and -10 <= offset < 10:
                counts = expected.setdefault((region, league, matchup), [0, 0, 0, 0])
                counts[2 * (offset >= 0)] += 1
                counts[2 * (offset >= 0) + 1] += decision == "WIN"
    expected = {key: c for key, c in expected.items() if c[0] and c[2]}
    assert len(found) == len(expected) > 20
    for row in found:
        games_pre, wins_pre, games_post, wins_post = expected[row.region, row.league, row.matchup]
        assert (row.games_pre, row.games_post) == (games_pre, games_post)
        assert row.winrate_pre == pytest.approx(wins_pre / games_pre)
        assert row.winrate_delta == pytest.approx(wins_post / games_post - wins_pre / games_pre)


def _gradient_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The same maximum by many small uphill steps."""
    at = np.zeros(2)
    for _ in range(40_000):
        missed = y - 1 / (1 + np.exp(-(at[0] + at[1] * x)))
        at += np.array([missed.sum() - at[0], (missed * x).sum() - at[1]]) / (len(x) * (1 + (x * x).mean()))
    return at


def test_balance_at_equal_rating_equals_an_independent_fit(spark):
    rows = _random_matches(3000)
    found = {row.matchup: row for row in M.balance_at_equal_rating(M.rating_gap_counts(M.match_sides(spark.createDataFrame(rows, MATCHES)))).collect()}
    assert set(found) == {"PvT", "TvZ", "ZvP"}
    for matchup, row in found.items():
        played = [(s[4] - s[6], s[3] == "WIN") for s in _sides(rows) if s[2] == matchup and {s[3], s[5]} == {"WIN", "LOSS"} and None not in (s[4], s[6])]
        gap, won = np.array(played, dtype=float).T
        a, b = _gradient_fit(gap / 400, won)
        assert (row.matches, row.winrate) == (len(played), pytest.approx(won.mean()))
        assert row.rating_effect == pytest.approx(b, abs=1e-6)
        assert row.even_winrate == pytest.approx(1 / (1 + math.exp(-a)), abs=1e-6)


def test_one_sided_matchups_still_have_a_fit(spark):
    rows = [_match(n, 0, ("a.2", "WIN", 9000), ("b.1", "LOSS", 1000)) for n in range(50)]
    (row,) = M.balance_at_equal_rating(M.rating_gap_counts(M.match_sides(spark.createDataFrame(rows, MATCHES)))).collect()
    assert (row.matchup, row.matches, row.winrate) == ("PvT", 50, 1.0)
    assert 0 < row.rating_effect < 1 and 0.5 < row.even_winrate < 0.6


def test_sort_orders_put_nulls_last_and_text_by_locale(spark):
    rows = [(1, "u1", "Zeal", 5, 1), (1, "u2", "amber", None, 2), (1, "u3", None, 7, 3), (1, "u4", "", 5, 4), (1, "u5", "Éclair", None, 5), (2, "u6", "x", 1, 6)]
    df = spark.createDataFrame(rows, "player bigint, uid string, name string, faced int, seen int")
    found: dict[tuple, list] = {}
    for row in sort_orders(df, "player", "uid", ["name"], ["faced"], [df.seen.desc()]).orderBy("position").collect():
        found.setdefault((row.player, row.sort_key, row.direction), []).append(row.uid)
    assert found[1, "name", "asc"] == ["u4", "u2", "u5", "u1", "u3"]
    assert found[1, "name", "desc"] == ["u1", "u5", "u2", "u4", "u3"]
    assert found[1, "faced", "asc"] == ["u4", "u1", "u3", "u5", "u2"]
    assert found[1, "faced", "desc"] == ["u3", "u4", "u1", "u5", "u2"]
    assert found[2, "name", "asc"] == found[2, "faced", "desc"] == ["u6"]
