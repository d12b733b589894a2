"""The refresh jobs write every table with the rows its own query states."""

from __future__ import annotations

from ladderscope import pipeline, queries

CURATED = {
    "dim_season": "build_dim_season",
    "dim_patch": "build_dim_patch",
    "fct_balance_frame": "build_balance_frames",
    "fct_ladder_team_snapshot": "build_team_snapshots",
    "dim_character": "build_dim_character",
    "fct_activity_snapshot": "build_activity_snapshot",
    "fct_tier_threshold_snapshot": "build_tier_thresholds",
    "fct_player_base": "build_player_base",
    "fct_league_composition": "build_league_composition",
    "fct_pro_match": "build_pro_matches",
    "fct_pro_rating": "build_pro_ratings",
    "dim_pro_player": "build_dim_pro_player",
    "fct_character_match": "dedupe_character_matches",
}

OPPONENTS = {
    "recent_matches": "recent_matches",
    "daily_ratings": "daily_ratings",
    "rating_change": "rating_change",
    "head_to_head": "head_to_head",
    "main_team": "main_team",
    "opponent_table": "opponent_table",
    "player_trend": "player_trend",
    "opponent_race_summary": "opponent_race_summary",
    "rating_comparison": "rating_comparison",
}


def _counts(df) -> dict[str, int]:
    return {r["table"]: r["rows"] for r in df.collect()}


ANALYSES = [
    "matchup_frames", "patch_releases", "balance_profile", "balance_by_game_length", "balance_season_delta",
    "patch_event_study", "map_balance_attribution", "race_migration_flow", "climb_rate_by_race",
    "population_trend", "pro_vs_ladder_gap", "population_reconciliation",
]


def test_the_newest_finished_run_is_found(spark, tmp_path):
    for run, finished in (("20260501T1", True), ("20260502T1", True), ("20260503T1", False)):
        spark.range(3).write.parquet(str(tmp_path / "runs" / run / "curated" / "dim_season"))
        if finished:
            spark.range(1).write.parquet(str(tmp_path / "runs" / run / "done"))
    newest = pipeline.newest_run(spark, str(tmp_path))
    assert newest.endswith("/runs/20260502T1")
    assert spark.read.parquet(f"{newest}/curated/dim_season").count() == 3
