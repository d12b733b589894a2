"""Published datasets: string values, NULL fields kept, one JSON line per row."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from ladderscope.sources.export import export_json, new_publication, newest_publication, publish, read_published


def _lines(path: str) -> list[dict]:
    rows = []
    for part in sorted(Path(path).glob("part-*")):
        rows += [json.loads(line) for line in part.read_text().splitlines() if line.strip()]
    return rows


def test_export_json_round_trips_every_value_as_text(spark, tmp_path):
    df = spark.createDataFrame(
        [
            (1, 0.5216400911161732, True, "PvT", dt.datetime(2025, 3, 5, 3, 0)),
            (2, None, False, None, None),
            (3, -1e-05, None, "ZvP", dt.datetime(2026, 1, 1, 0, 0)),
        ],
        "season int, winrate double, significant boolean, matchup string, release_ts timestamp",
    )
    path = export_json(df, str(tmp_path / "site"), "profile")
    got = sorted(_lines(path), key=lambda r: r["season"])
    assert [set(r) for r in got] == [set(df.columns)] * 3
    assert all(v is None or isinstance(v, str) for r in got for v in r.values())
    want = [
        {c: (None if v is None else str(v)) for c, v in row.asDict().items()}
        for row in df.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in df.columns]).orderBy("season").collect()
    ]
    assert got == want
    assert got[0]["significant"] == "true" and got[1]["significant"] == "false"
    assert got[1]["winrate"] is None and got[2]["significant"] is None


def test_publish_writes_each_dataset_and_a_utc_stamp(spark, tmp_path):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([], "y string")
    paths = publish({"a": a, "b": b}, str(tmp_path / "site"))
    assert set(paths) == {"a", "b", "meta"}
    assert len(_lines(paths["a"])) == 2 and _lines(paths["b"]) == []
    (meta,) = _lines(paths["meta"])
    stamp = dt.datetime.strptime(meta["generated_at"], "%Y-%m-%dT%H:%M:%SZ")
    assert abs((dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - stamp).total_seconds()) < 600


def test_readers_see_the_newest_complete_publication_with_its_types(spark, tmp_path):
    site = str(tmp_path / "site")
    rows = [spark.createDataFrame([(k, k / 3)], "x int, y double") for k in range(3)]
    publish({"a": rows[0]}, new_publication(site))
    publish({"a": rows[1]}, new_publication(site))
    # the third one stops before its meta is written
    export_json(rows[2], new_publication(site), "a")
    shown = read_published(spark, newest_publication(spark, site), ["a"], {"x": "int", "y": "double", "z": "boolean"})
    assert [tuple(r) for r in shown.collect()] == [("a", 1, 1 / 3, None)]
