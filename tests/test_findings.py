"""Patch findings and rating form on hand-built rows with expected results worked out by hand."""

from __future__ import annotations

import datetime as dt

from ladderscope.plans.analyses import patch_findings
from ladderscope.plans.opponents import rating_form


def _day(month: int, day: int) -> dt.datetime:
    return dt.datetime(2026, month, day)


def test_patch_findings_count_each_slice_once_per_version_released_in_its_season(spark):
    seasons = spark.createDataFrame(
        [(1, "EU", _day(1, 1), _day(2, 1)), (2, "EU", _day(2, 1), _day(3, 1))],
        "season_bnet_id int, region string, start_ts timestamp, end_ts timestamp",
    )
    # 5.1 comes out twice in season 1; 5.2 exactly at the start of season 2; 5.3 elsewhere
    releases = spark.createDataFrame(
        [("EU", "5.1", _day(1, 5)), ("EU", "5.1", _day(1, 9)), ("EU", "5.2", _day(2, 1)), ("US", "5.3", _day(1, 5))],
        "region string, version string, release_ts timestamp",
    )
    delta = spark.createDataFrame(
        [
            (1, "EU", "MASTER", "PvT", 0.02, True),
            (1, "EU", "MASTER", "PvT", -0.01, False),
            (1, "EU", "MASTER", "TvP", 0.5, True),
            (2, "EU", "MASTER", "PvT", None, None),
        ],
        "season_bnet_id int, region string, league string, matchup string, winrate_delta double, delta_significant boolean",
    )
    study = spark.createDataFrame([("5.2", "ZvP", 0.0, False)], "version string, matchup string, winrate_delta double, delta_significant boolean")
    found = patch_findings(delta, seasons, releases, study, ["PvT", "TvZ", "ZvP"])
    assert {tuple(r) for r in found.collect()} == {
        ("5.1", "MASTER", "PvT", 2, 1, 1, 1, -0.01, 0.02),
        ("5.2", "MASTER", "PvT", 1, 0, 0, 0, None, None),
        ("5.2", "PRO", "ZvP", 1, 0, 0, 0, 0.0, 0.0),
    }


def test_rating_form_ignores_what_came_after_the_date(spark):
    as_of = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    # days before the date, rating; the last two points come later, one of them on the same day
    points = [(91, 1), (90, 100), (40, 130), (30, 150), (29.9, 155), (0, 170), (-0.1, 999), (-3, 5)]
    history = [int(as_of.timestamp() - days * 86400) for days, _ in points]
    rows = [("a", as_of, "f", history, [r for _, r in points]), ("b", as_of, "f", history[2:3], [7]), ("c", as_of, "f", history[-1:], [7])]
    schema = "legacy_uid string, ingest_ts timestamp, _file string, timestamps array<bigint>, ratings array<int>"
    form = rating_form(spark.createDataFrame(rows, schema), as_of)
    # the points 30 and 29.9 days back fall on one day, whose last rating is 155
    assert {tuple(r) for r in form.collect()} == {("a", 170, 2, 15, 4, 70), ("b", 7, 0, None, 1, None)}
