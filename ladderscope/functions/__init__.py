"""Domain column expressions, all JVM-side (no Python UDFs)."""

from ladderscope.functions.domain import (
    LEAGUES,
    RACES,
    league_name,
    matchup,
    race_from_uid,
    race_name,
    rates_differ,
    register_sql_functions,
    wilson_high,
    wilson_low,
)

__all__ = [
    "LEAGUES",
    "RACES",
    "league_name",
    "matchup",
    "race_from_uid",
    "race_name",
    "rates_differ",
    "register_sql_functions",
    "wilson_high",
    "wilson_low",
]
