"""Dashboard exports and the views built on them.

Exports keep the three canonical matchups; an ``ALL`` region pools the regional
counts with ``GROUPING SETS`` so detail and total come from one scan. The views
are small published results, so numbering them with a single global window is fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderscope.functions.domain import rate, round_half_away
from ladderscope.operators.ranking import numbered

CANONICAL = ["PvT", "TvZ", "ZvP"]
#: Types of all published columns; the datasets hold them as text.
PUBLISHED_TYPES = {
    "season_bnet_id": "int",
    "region": "string",
    "league": "string",
    "matchup": "string",
    "minute_bucket": "int",
    "version": "string",
    "release_ts": "timestamp",
    "winrate": "double",
    "games": "bigint",
    "winrate_prev_pct": "double",
    "winrate_cur_pct": "double",
    "delta_pct": "double",
    "delta_significant": "boolean",
    "patches_in_season": "string",
    "games_prev": "bigint",
    "games_cur": "bigint",
    "games_pre": "bigint",
    "games_post": "bigint",
    "release_order": "int",
}
HEATMAP_LEAGUES = ["DIAMOND", "MASTER", "GRANDMASTER"]


def _with_all_regions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum wins and games per ``keys`` + region and per ``keys`` alone (region ``ALL``)."""
    grouped = df.groupingSets([[*keys, "region"], keys], *keys, "region").agg(
        F.sum("wins").alias("wins"), F.sum("games").alias("games"), F.grouping("region").alias("__total")
    )
    return grouped.withColumn("region", F.when(F.col("__total") == 1, F.lit("ALL")).otherwise(F.col("region"))).drop(
        "__total"
    )


def export_profile(profile: DataFrame) -> DataFrame:
    """Published win rates per season, region and league, plus all regions pooled."""
    rows = profile.where(F.col("matchup").isin(*CANONICAL))
    pooled = _with_all_regions(rows, ["season_bnet_id", "league", "matchup"])
    return pooled.select(
        "season_bnet_id", "region", "league", "matchup", rate("wins", "games").alias("winrate"), "games"
    )


def export_game_length(by_minute: DataFrame, max_minute: int = 40, min_games: int = 100) -> DataFrame:
    """Published win rates per game-length bucket with a games floor, plus all regions.

    Grandmaster uses five-minute buckets, the other leagues single minutes. The floor
    applies after pooling, so ``ALL`` includes regional cells below it.
    """
    rows = by_minute.where(F.col("matchup").isin(*CANONICAL) & (F.col("game_minute") <= max_minute))
    bucket = F.when(
        F.col("league") == "GRANDMASTER", (F.floor(F.col("game_minute") / 5) * 5).cast("int")
    ).otherwise(F.col("game_minute"))
    rows = rows.withColumn("minute_bucket", bucket)
    pooled = _with_all_regions(rows, ["season_bnet_id", "league", "matchup", "minute_bucket"])
    return pooled.where(F.col("games") >= min_games).select(
        "season_bnet_id", "region", "league", "matchup", "minute_bucket", rate("wins", "games").alias("winrate"), "games"
    )


def export_season_delta(deltas: DataFrame) -> DataFrame:
    """Published season shifts as percentages, each rounded separately to one decimal."""
    rows = deltas.where(F.col("matchup").isin(*CANONICAL))
    return rows.select(
        "season_bnet_id", "region", "league", "matchup",
        round_half_away(F.col("winrate_prev") * 100).alias("winrate_prev_pct"),
        round_half_away(F.col("winrate_cur") * 100).alias("winrate_cur_pct"),
        round_half_away(F.col("winrate_delta") * 100).alias("delta_pct"),
        "delta_significant", "patches_in_season", "games_prev", "games_cur",
    )


def export_patch_event(study: DataFrame, min_games: int = 100) -> DataFrame:
    """Published patch shifts with at least ``min_games`` series in each phase, in release order."""
    rows = study.where(
        F.col("matchup").isin(*CANONICAL) & (F.col("games_pre") >= min_games) & (F.col("games_post") >= min_games)
    ).select(
        "version", "release_ts", "matchup",
        round_half_away(F.col("winrate_delta") * 100).alias("delta_pct"),
        "delta_significant", "games_pre", "games_post",
    )
    return numbered(rows, [F.col("release_ts"), F.col("version"), F.col("matchup")], "release_order")


def available_seasons(profile_export: DataFrame) -> DataFrame:
    """Seasons offered by the dashboard, newest first; the newest is the default."""
    seasons = profile_export.select("season_bnet_id").distinct()
    ranked = numbered(seasons, [F.col("season_bnet_id").desc()], "position")
    return ranked.withColumn("is_default", F.col("position") == 1)


def _cells(df: DataFrame, keys: list[str], measures: dict[str, str], matchups=CANONICAL) -> DataFrame:
    """One row per ``keys`` with each matchup's measures side by side (NULL if absent)."""
    aggs = [
        F.max(F.when(F.col("matchup") == m, F.col(src))).alias(f"{m.lower()}_{name}")
        for m in matchups
        for name, src in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def winrate_heatmap(profile_export: DataFrame) -> DataFrame:
    """League by matchup grid for every season and region view, all three leagues present."""
    views = profile_export.select("season_bnet_id", "region").distinct()
    grid = views.select("season_bnet_id", "region", F.explode(F.array(*[F.lit(x) for x in HEATMAP_LEAGUES])).alias("league"))
    cells = _cells(profile_export, ["season_bnet_id", "region", "league"], {"winrate": "winrate", "games": "games"})
    return grid.join(cells, ["season_bnet_id", "region", "league"], "left").select(
        "season_bnet_id", "region", "league",
        "pvt_winrate", "pvt_games", "tvz_winrate", "tvz_games", "zvp_winrate", "zvp_games",
    )


def game_length_curves(length_export: DataFrame) -> DataFrame:
    """One curve over game length per matchup and view, buckets ascending (at most 41)."""
    points = F.sort_array(F.collect_list(F.struct("minute_bucket", "winrate", "games")))
    return length_export.groupBy("season_bnet_id", "region", "league", "matchup").agg(points.alias("points"))


def ranked_season_deltas(delta_export: DataFrame, region: str = "ALL", league: str = "GRANDMASTER") -> DataFrame:
    """Season shifts of one league (and region unless ``ALL``): significant first, then by size."""
    rows = delta_export.where(F.col("league") == league)
    if region != "ALL":
        rows = rows.where(F.col("region") == region)
    significance = F.when(F.col("delta_significant"), 0).when(~F.col("delta_significant"), 1).otherwise(2)
    ranked = numbered(
        rows,
        [
            significance.asc(),
            F.abs("delta_pct").desc_nulls_last(),
            F.col("season_bnet_id").desc(),
            F.col("region").asc(),
            F.col("matchup").asc(),
        ],
        "position",
    )
    return ranked.select(
        "position", "season_bnet_id", "region", "league", "matchup", "delta_pct", "delta_significant",
        "winrate_prev_pct", "winrate_cur_pct", "patches_in_season",
    )


def patch_shift_matrix(patch_export: DataFrame) -> DataFrame:
    """Patch by matchup grid of shifts, significance and sample sizes, in release order."""
    cells = _cells(
        patch_export,
        ["version", "release_ts"],
        {"delta_pct": "delta_pct", "significant": "delta_significant", "games_pre": "games_pre", "games_post": "games_post"},
    )
    ranked = numbered(cells, [F.col("release_ts"), F.col("version")], "release_order")
    cols = [f"{m.lower()}_{n}" for m in CANONICAL for n in ("delta_pct", "significant", "games_pre", "games_post")]
    return ranked.select("version", "release_ts", "release_order", *cols)
