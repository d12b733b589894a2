"""Loads of old files and of versions in any order, empty payloads, and season changes.

All rows are made up for these tests; expected results are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ladderscope import queries
from ladderscope.plans import analyses, curated
from ladderscope.sources import landing

DOCS = (
    "source string, endpoint string, _file string, ingest_ts timestamp, file_modified_ts timestamp, "
    "request_params map<string,string>, payload string"
)


def _doc(path: str, day: int, payload: str, endpoint: str = "activity"):
    at = dt.datetime(2026, 1, day, 12)
    return ("ladder", endpoint, path, at, at, {}, payload)


def _activity(games: int) -> str:
    return '{"55": {"regionGamesPlayed": {"EU": %d}}}' % games


def _add_file(spark, folder, rows, age_days: int = 0) -> None:
    """Write one more file of landing documents, dated some days back."""
    before = set(folder.glob("*.parquet"))
    spark.createDataFrame(rows, DOCS).coalesce(1).write.mode("append").parquet(str(folder))
    for path in set(folder.glob("*.parquet")) - before:
        modified = time.time() - age_days * 86400
        os.utime(path, (modified, modified))


def test_files_load_whatever_their_age_and_versions_in_any_order(spark, tmp_path):
    folder, root = tmp_path / "landing_docs.parquet", str(tmp_path / "out")
    _add_file(spark, folder, [_doc("a", 9, _activity(222))])
    assert queries.load_raw_feeds(spark, str(tmp_path), root).count() == 1
    # an old file with another path, and the earlier version of the known path
    _add_file(spark, folder, [_doc("b", 3, _activity(7)), _doc("a", 2, _activity(111))], age_days=30)
    loaded = {r._file: r.payload for r in queries.load_raw_feeds(spark, str(tmp_path), root).collect()}
    assert loaded == {"a": _activity(111), "b": _activity(7)}
    assert queries.load_raw_feeds(spark, str(tmp_path), root).count() == 2


def test_landing_zone_with_only_daily_feeds_can_be_read(spark, tmp_path):
    root = str(tmp_path / "zone")
    landing.write_landing(spark.createDataFrame([_doc("s", 1, "[]", "seasons")], DOCS), root)
    assert [r.endpoint for r in landing.read_landing(spark, root).collect()] == ["seasons"]


@pytest.mark.parametrize("payload", ["{}", "null", "", "[]", None])
def test_payloads_without_elements_give_no_season(spark, payload):
    docs = spark.createDataFrame([_doc("s", 1, payload, "seasons")], DOCS)
    assert curated.dim_season(docs).count() == 0


def test_league_transitions_pair_only_consecutive_seasons(spark):
    day = dt.date
    rows = [
        (1, 51, day(2025, 1, 1), "Master"),
        (1, 51, day(2025, 1, 9), "Diamond"),
        (1, 52, day(2025, 4, 1), "Master"),
        (2, 51, day(2025, 1, 1), None),
        (2, 52, day(2025, 4, 1), "Master"),
        (3, 51, day(2025, 1, 1), "Master"),
        (3, 53, day(2025, 9, 1), "Master"),
    ]
    snapshots = spark.createDataFrame(rows, "team_id long, season_bnet_id int, snapshot_date date, league string")
    found = {tuple(r) for r in analyses.league_transition_matrix(snapshots).collect()}
    assert found == {(51, "Diamond", "Master", 1), (51, None, "Master", 1)}


def test_map_trend_compares_a_map_with_all_maps_of_its_slice(spark):
    frames = spark.createDataFrame(
        [
            (51, "EU", "Master", "TvZ", 1, "Old name", 30, 40),
            (51, "EU", "Master", "TvZ", 2, "Other", 10, 40),
            (52, "EU", "Master", "TvZ", 1, None, 20, 40),
            (54, "EU", "Master", "TvZ", 1, None, 20, 40),
        ],
        "season_bnet_id int, region string, league string, matchup string, map_id int, map_name string, wins long, games long",
    )
    seasons = spark.createDataFrame(
        [(52, "EU", dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1))], "season_bnet_id int, region string, start_ts timestamp, end_ts timestamp"
    )
    releases = spark.createDataFrame([("5.1", "EU", dt.datetime(2025, 5, 1))], "version string, region string, release_ts timestamp")
    (row,) = analyses.map_balance_trend(frames, seasons, releases).collect()
    assert (row.season_bnet_id, row.map_name, row.patches_in_season) == (52, "Old name", "5.1")
    assert (row.deviation_prev, row.deviation_cur, row.deviation_change) == (0.25, 0.0, -0.25)


def test_ninety_days_reach_further_back_than_thirty(spark, tmp_path):
    as_of = dt.datetime(2026, 6, 1, tzinfo=dt.UTC)
    times = [int((as_of - dt.timedelta(days=d)).timestamp()) for d in (60, 10)]
    rows = [("f", as_of, "t.1", times, [3000, 3100])]
    schema = "_file string, ingest_ts timestamp, legacy_uid string, timestamps array<long>, ratings array<int>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "rating_histories.parquet"))
    ratings = [
        sorted(r.rating for r in queries.daily_ratings(spark, str(tmp_path), as_of=as_of, days=days).select(F.col("rating")).collect())
        for days in (30, 90)
    ]
    assert ratings == [[3100], [3000, 3100]]
