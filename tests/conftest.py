"""Shared fixtures: a local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1``
table sets; it must be set, the tests pick no folder of their own.
"""

from __future__ import annotations

import json
import os
import sys
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

RAW_TABLES = [
    "landing_docs",
    "balance_reports",
    "team_snapshots",
    "character_matches",
    "rating_histories",
    "pro_matches",
    "pro_ratings",
]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ladderscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    from ladderscope import session as ls_session

    ls_session.configure(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every raw table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{glob}')")
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _plain(value):
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in sorted(value.items())}
    if hasattr(value, "asDict"):
        return _plain(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not isinstance(value, (str, bytes))):
        items = value.tolist() if hasattr(value, "tolist") else value
        if items and all(isinstance(v, tuple) and len(v) == 2 for v in items):
            # a map arrives from Spark as (key, value) pairs
            return {str(k): _plain(v) for k, v in sorted(items, key=lambda kv: str(kv[0]))}
        return [_plain(v) for v in items]
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float):
        # nested integers may arrive as floats, and missing values as NaN
        if value != value:
            return None
        if value.is_integer():
            return int(value)
    return value


def _canonical_nested(frame: pd.DataFrame) -> pd.DataFrame:
    """Nested values (arrays, structs) as canonical JSON text, so both sides compare alike."""
    out = frame.copy()
    for c in out.columns:
        if out[c].dtype == object and any(
            isinstance(v, (dict, list, tuple)) or hasattr(v, "tolist") or hasattr(v, "asDict")
            for v in out[c].dropna().head(50)
        ):
            out[c] = [None if v is None else json.dumps(_plain(v), sort_keys=True, default=str) for v in out[c]]
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Equal as multisets of rows over the same column names, in any order.

    Doubles compare after rounding to ``digits`` decimals and timestamps as UTC
    wall-clock times.
    """
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _canonical_nested(actual), _canonical_nested(expected)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("actual_rows", actual)
    con.register("expected_rows", expected)

    def types_of(table: str) -> dict[str, str]:
        return {c: t.upper() for c, t in con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {table})").fetchall()}

    floats = ("DOUBLE", "FLOAT", "REAL")
    integers = ("BIGINT", "INTEGER", "SMALLINT", "TINYINT", "HUGEINT", "UBIGINT", "UINTEGER")
    kinds = {}
    a_types, e_types = types_of("actual_rows"), types_of("expected_rows")
    for c in expected.columns:
        pair = (a_types[c], e_types[c])
        if all(t.startswith(integers) or t in floats for t in pair) and any(t.startswith(integers) for t in pair):
            # a nullable integer column arrives in pandas as float64
            kinds[c] = "integer"
        elif any(t in floats or t.startswith("DECIMAL") for t in pair):
            kinds[c] = "float"
        elif any(t.startswith("TIMESTAMP") for t in pair):
            kinds[c] = "timestamp"
        else:
            kinds[c] = "other"

    def select(table: str) -> str:
        parts = []
        for c in expected.columns:
            q = f'"{c}"'
            if kinds[c] == "integer":
                parts.append(f"CAST(round(CAST({q} AS DOUBLE)) AS BIGINT) AS {q}")
            elif kinds[c] == "float":
                x = f"CAST({q} AS DOUBLE)"
                parts.append(f"CASE WHEN abs({x}) >= 1e6 THEN round({x}) ELSE round({x}, {digits}) END AS {q}")
            elif kinds[c] == "timestamp":
                parts.append(f"CAST({q} AS TIMESTAMP) AS {q}")
            else:
                parts.append(q)
        return f"SELECT {', '.join(parts)} FROM {table}"

    try:
        a, e = select("actual_rows"), select("expected_rows")
        extra = con.execute(f"{a} EXCEPT ALL {e} LIMIT 5").fetchall()
        missing = con.execute(f"{e} EXCEPT ALL {a} LIMIT 5").fetchall()
    finally:
        con.close()
    assert not extra and not missing, {"unexpected": extra, "missing": missing}
