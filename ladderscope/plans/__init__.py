"""Curated tables, analyses, dashboard exports and opponent reports as DataFrame plans.

Beside the plan modules, ``<query>.sql`` files state a query's result as DuckDB SQL
over the raw tables; tests compare the Spark plans with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL of each query that has one, keyed by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
