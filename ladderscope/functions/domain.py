"""League and race decoding and the binomial statistics used by every rate.

Everything here builds a ``Column`` so Catalyst can fold, inline and codegen it;
``register_sql_functions`` exposes the same logic to SQL users.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# League codes 0-6 of the ladder API, lowest first.
LEAGUES = ["BRONZE", "SILVER", "GOLD", "PLATINUM", "DIAMOND", "MASTER", "GRANDMASTER"]

# Race names; digit codes "1".."4" in uids and reports mean these, in this order.
RACES = ["TERRAN", "PROTOSS", "ZERG", "RANDOM"]

# Normal-approximation constants of the 95% Wilson interval and the z-test, as
# published: z = 1.96, z^2/2 = 1.92, z^2 = 3.84, z^2/4 = 0.96 (rounded, not 1.96^2).
Z = 1.96
HALF_Z2 = 1.92
Z2 = 3.84
QUARTER_Z2 = 0.96


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def league_name(code) -> Column:
    """League name of a numeric code 0-6, NULL for anything else."""
    code = _col(code)
    names = F.array(*[F.lit(n) for n in LEAGUES])
    return F.when((code >= 0) & (code <= 6), F.get(names, code.cast("int")))


def race_name(text) -> Column:
    """Upper-cased race name, or the race of a digit code "1".."4"; otherwise NULL."""
    t = _col(text)
    up = F.upper(t)
    digits = F.create_map(*[x for i, r in enumerate(RACES) for x in (F.lit(str(i + 1)), F.lit(r))])
    return F.when(up.isin(*RACES), up).otherwise(F.element_at(digits, t))


def race_from_uid(uid) -> Column:
    """Race of a team uid ending in ``.1`` .. ``.4``; NULL without that suffix."""
    digit = F.regexp_extract(_col(uid), r"\.([1-4])$", 1)
    return F.when(digit != "", race_name(digit))


def matchup(race, versus_race) -> Column:
    """Ordered race pair such as ``PvT``: initials joined by ``v``."""
    return F.concat(F.left(_col(race), F.lit(1)), F.lit("v"), F.left(_col(versus_race), F.lit(1)))


def _wilson(wins, games, sign: float) -> Column:
    n = _col(games).cast("double")
    w = _col(wins).cast("double")
    p = w / n
    centre = p + F.lit(HALF_Z2) / n
    half = F.lit(Z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(QUARTER_Z2) / (n * n))
    return F.when(n > 0, (centre + F.lit(sign) * half) / (F.lit(1.0) + F.lit(Z2) / n))


def wilson_low(wins, games) -> Column:
    """Lower 95% Wilson bound of ``wins / games``; NULL unless games > 0, never clamped."""
    return _wilson(wins, games, -1.0)


def wilson_high(wins, games) -> Column:
    """Upper 95% Wilson bound of ``wins / games``; NULL unless games > 0, never clamped."""
    return _wilson(wins, games, 1.0)


def rates_differ(w1, n1, w2, n2) -> Column:
    """Pooled two-sided z-test at 95%: is ``w2/n2`` different from ``w1/n1``?

    Strict inequality; NULL unless both samples are non-empty.
    """
    a, b = _col(n1).cast("double"), _col(n2).cast("double")
    x, y = _col(w1).cast("double"), _col(w2).cast("double")
    q = (x + y) / (a + b)
    spread = F.lit(Z) * F.sqrt(q * (F.lit(1.0) - q) * (F.lit(1.0) / a + F.lit(1.0) / b))
    return F.when((a > 0) & (b > 0), F.abs(y / b - x / a) > spread)


def rate(wins, games) -> Column:
    """``wins / games`` as a double, NULL when games is 0 or NULL."""
    return F.try_divide(_col(wins).cast("double"), _col(games).cast("double"))


def with_wilson(df, wins="wins", games="games", prefix="", suffix=""):
    """Add ``winrate``, ``ci_low`` and ``ci_high`` computed from pooled counts."""
    return (
        df.withColumn(f"{prefix}winrate{suffix}", rate(wins, games))
        .withColumn(f"{prefix}ci_low{suffix}", wilson_low(wins, games))
        .withColumn(f"{prefix}ci_high{suffix}", wilson_high(wins, games))
    )


def round_half_away(x, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(_col(x), digits)


_SQL_FUNCTIONS = {
    "league_name": (
        "code INT", "STRING",
        "CASE WHEN code BETWEEN 0 AND 6 THEN get(array('BRONZE','SILVER','GOLD','PLATINUM',"
        "'DIAMOND','MASTER','GRANDMASTER'), code) END",
    ),
    "race_name": (
        "t STRING", "STRING",
        "CASE WHEN upper(t) IN ('TERRAN','PROTOSS','ZERG','RANDOM') THEN upper(t) "
        "ELSE element_at(map('1','TERRAN','2','PROTOSS','3','ZERG','4','RANDOM'), t) END",
    ),
    "wilson_low": (
        "w DOUBLE, n DOUBLE", "DOUBLE",
        "CASE WHEN n > 0 THEN (w / n + 1.92D / n - 1.96D * sqrt((w / n) * (1D - w / n) / n "
        "+ 0.96D / (n * n))) / (1D + 3.84D / n) END",
    ),
    "wilson_high": (
        "w DOUBLE, n DOUBLE", "DOUBLE",
        "CASE WHEN n > 0 THEN (w / n + 1.92D / n + 1.96D * sqrt((w / n) * (1D - w / n) / n "
        "+ 0.96D / (n * n))) / (1D + 3.84D / n) END",
    ),
    "rates_differ": (
        "w1 DOUBLE, n1 DOUBLE, w2 DOUBLE, n2 DOUBLE", "BOOLEAN",
        "CASE WHEN n1 > 0 AND n2 > 0 THEN abs(w2 / n2 - w1 / n1) > 1.96D * sqrt("
        "((w1 + w2) / (n1 + n2)) * (1D - (w1 + w2) / (n1 + n2)) * (1D / n1 + 1D / n2)) END",
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the domain functions as temporary SQL functions of this session."""
    for name, (args, returns, body) in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}"
        )
