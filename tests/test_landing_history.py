"""Importing landing archives and replaying daily loads. All documents are made up here."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from ladderscope.sources import landing, replay

DAILY = "raw/source=ladder/endpoint=seasons/dt=2026-05-01/seasons.json.gz"
HOURLY = "raw/source=ladder/endpoint=activity/dt=2026-05-01/hh=07/a b+c%41.json.gz"


def _put(root, name: str, document: dict | str) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    text = document if isinstance(document, str) else json.dumps(document, indent=1)
    path.write_bytes(gzip.compress(text.encode()))


def test_the_path_of_a_file_decides_what_it_is(spark, tmp_path):
    said = {"_file": "raw/source=x/endpoint=y/dt=2000-01-01/z.json.gz", "source": "x", "endpoint": "y", "dt": "2000-01-01"}
    for name in (DAILY, HOURLY):
        _put(tmp_path, name, {**said, "ingest_ts": "2026-05-01T09:30:00+02:00", "request_params": {"season": "61"}, "payload": [{"a": "ü"}]})
    _put(tmp_path, "notes/readme.json.gz", {"payload": 1})
    rows = {row._file: row for row in landing.read_archive(spark, str(tmp_path)).withColumn("ingest_ts", F.col("ingest_ts").cast("string")).collect()}
    assert set(rows) == {DAILY, HOURLY}
    assert rows[HOURLY][1:] == ("ladder", "activity", "2026-05-01", "07", "2026-05-01 07:30:00", {"season": "61"}, '[{"a":"ü"}]')
    assert rows[DAILY][1:5] == ("ladder", "seasons", "2026-05-01", None)


@pytest.mark.parametrize("name", [DAILY, HOURLY])
def test_archives_of_one_kind_of_feed_load_with_any_payload(spark, tmp_path, name):
    payloads = {"null": None, "[]": [], "{}": {}, '"text"': "text", "1.5": 1.5}
    for k, payload in enumerate(payloads.values()):
        _put(tmp_path, name.replace(".json", f"{k}.json"), {"ingest_ts": "2026-05-01T00:00:00Z", "request_params": {}, "payload": payload})
    _put(tmp_path, name, "not json")
    rows = landing.read_archive(spark, str(tmp_path)).collect()
    assert sorted(str(row.payload) for row in rows) == sorted([*payloads, "None"])
    assert {(row.source, row.ingest_ts is None) for row in rows} == {("ladder", False), ("ladder", True)}


VERSIONS = "source string, endpoint string, _file string, ingest_ts timestamp, file_modified_ts timestamp, request_params map<string,string>, payload string"


def _version(day: int, name: str, payload: str, endpoint: str = "seasons", hour: int = 5) -> tuple:
    at = dt.datetime(2026, 5, day, hour, tzinfo=dt.UTC)
    return ("ladder", endpoint, name, at, at, {"p": "1"}, payload)


HISTORY = [
    _version(1, "a", "a, first"),
    _version(1, "a", "a, end of day 1", hour=23),
    _version(1, "b", "b"),
    _version(1, "b", "b"),
    _version(2, "a", "a, too late"),
    _version(4, "c", "c"),
    _version(4, "a", "a, again too late"),
    _version(4, "x", "x", endpoint="teams"),
]
REPORT = {
    (1, "seasons", 2, 0, 2),
    (2, "seasons", 0, 1, 2),
    (4, "seasons", 1, 1, 3),
    (4, "teams", 1, 0, 1),
}


@pytest.mark.parametrize("calls", [[None], [1, 2, 3, 4], [2, 2, None, None]])
def test_calls_by_day_or_all_at_once_leave_the_same_state(spark, tmp_path, calls):
    versions = spark.createDataFrame(HISTORY, VERSIONS)
    root = str(tmp_path / "state")
    for day in calls:
        replay.load_days(versions, root, day and dt.date(2026, 5, day))
    found = {(r.run_date.day, r.endpoint, r.new_files, r.overwritten_files, r.total_files) for r in replay.load_reports(spark, root).collect()}
    assert found == REPORT
    loaded = sorted(row.payload for row in replay.loaded_documents(spark, root).collect())
    assert loaded == ["a, end of day 1", "b", "c", "x"]


def test_a_run_stopped_before_its_report_is_done_again(spark, tmp_path, monkeypatch):
    versions, root = spark.createDataFrame(HISTORY, VERSIONS), str(tmp_path / "state")
    replay.load_days(versions, root, dt.date(2026, 5, 1))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(replay.F, "count_distinct", stop)
        replay.load_days(versions, root)
    assert len(list((tmp_path / "state" / "loaded").iterdir())) == 2
    replay.load_days(versions, root)
    assert replay.loaded_documents(spark, root).count() == 4
    assert replay.load_reports(spark, root).count() == len(REPORT)
