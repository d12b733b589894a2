"""Character histories, dated win rates and patch exports. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ladderscope.plans import analyses, curated, serving

DAY = dt.date(2026, 5, 1)


def test_character_periods_follow_each_change(spark):
    rng = random.Random(1)
    rows = []
    for team in range(40):
        for day in range(0, 30, rng.choice([1, 3])):
            name = rng.choice(["Ann#1", "ann#1", None]) if team % 3 else "Same#2"
            rows.append((team, team % 7 or None, DAY + dt.timedelta(days=day), name, rng.choice([None, 5]) if team % 2 else None, None))
    columns = "team_id long, character_id long, snapshot_date date, character_name string, pro_id long, pro_nickname string"
    expected = set()
    for character in range(1, 7):
        days = {r[2]: r[3:] for r in sorted(rows, key=lambda r: r[0]) if r[1] == character}
        periods = []
        for day in sorted(days):
            if not periods or periods[-1][1] != days[day]:
                periods.append((day, days[day]))
        ends = [start for start, _ in periods[1:]] + [None]
        expected |= {(character, start, end, *state) for (start, state), end in zip(periods, ends)}
    assert {tuple(r) for r in curated.character_history(spark.createDataFrame(rows, columns)).collect()} == expected


REPORTS = (
    "_file string, ingest_ts timestamp, request_params map<string,string>, frames array<struct<film_id:string,number:int,wins:bigint,games:bigint>>, "
    "films array<struct<film_id:string,map_id:int,spec_id:string>>, specs array<struct<spec_id:string,race:string,versus_race:string,frame_duration:string>>, "
    "maps array<struct<map_id:int,name:string>>"
)


def _report(day: int, hour: int, tier: str, frames: list[tuple]) -> tuple:
    asked = {"season": "60", "region": "EU", "league": "MASTER", "tier": tier}
    at = dt.datetime(2026, 5, day, hour, tzinfo=dt.UTC)
    films = [("pt", 1, "pt"), ("tz", 1, "tz"), ("tz", 2, "pt")]
    return (f"{day}-{hour}-{tier}", at, asked, frames, films, [("pt", "protoss", "2", None), ("pt", "X", "X", None), ("tz", "1", "Zerg", None)], [(1, "Map")])


def test_games_between_reports_are_growth_of_the_newest_frames(spark):
    reports = [
        _report(1, 3, "FIRST", [("tz", 5, 10, 20)]),
        _report(1, 9, "FIRST", [("tz", 5, 11, 22)]),
        _report(2, 3, "FIRST", []),
        _report(4, 3, "FIRST", [("tz", 5, 14, 30), ("tz", None, None, 4)]),
        _report(4, 3, "SECOND", [("tz", 5, 1, 2)]),
        _report(5, 3, "SECOND", [("tz", 5, 0, 1), ("gone", 5, 9, 9)]),
    ]
    found = {r.report_date.day: (r.previous_date and r.previous_date.day, r.wins, r.games, r.winrate) for r in analyses.winrate_between_reports(spark.createDataFrame(reports, REPORTS)).collect()}
    assert found == {1: (None, 11, 22, 0.5), 2: (1, 0, 0, None), 4: (2, 4, 14, pytest.approx(4 / 14)), 5: (4, -1, -1, None)}


def test_patch_exports_need_a_hundred_series_in_each_phase(spark):
    at = [dt.datetime(2026, 1, day, tzinfo=dt.UTC) for day in (5, 3)]
    rows = [
        ("5.1", at[0], "PvT", 0.02449, True, 100, 100),
        ("5.1", at[0], "TvZ", -0.0355, False, 99, 500),
        ("5.1", at[0], "TvP", 0.5, True, 900, 900),
        ("5.0", at[1], "ZvP", -0.1, False, 150, 101),
    ]
    study = spark.createDataFrame(rows, "version string, release_ts timestamp, matchup string, winrate_delta double, delta_significant boolean, games_pre long, games_post long")
    export = serving.export_patch_event(study)
    assert [(r.version, r.matchup, r.delta_pct, r.release_order) for r in export.orderBy("release_order").collect()] == [("5.0", "ZvP", -10.0, 1), ("5.1", "PvT", 2.4, 2)]
    old, new = serving.patch_shift_matrix(export).orderBy("release_order").collect()
    assert (old.version, old.zvp_delta_pct, old.zvp_games_post, old.pvt_delta_pct) == ("5.0", -10.0, 101, None)
    assert (new.version, new.pvt_significant, new.pvt_games_pre, new.tvz_games_pre) == ("5.1", True, 100, None)
