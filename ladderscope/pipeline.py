"""The daily jobs: load, curate, analyse and publish, as plain calls in lineage order.

``Inputs`` binds the raw tables of one tables folder to the curated plans; the
``refresh_*`` jobs write each layer below an output root and read it back, so each
layer is computed once and later steps scan Parquet instead of recomputing lineage.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderscope.plans import analyses as A
from ladderscope.plans import curated as C
from ladderscope.plans import opponents as L
from ladderscope.plans import serving as X
from ladderscope.session import configure
from ladderscope.sources.export import new_publication, publish
from ladderscope.sources.feeds import feed, feed_report, loaded_versions
from ladderscope.sources.landing import load_incremental, read_raw
from ladderscope.sources.tables import read_stream, read_table, replace_table


class Inputs:
    """Raw tables of one tables folder and the curated plans over them (lazy)."""

    def __init__(self, spark: SparkSession, tables_dir: str, docs: DataFrame | None = None):
        self.spark = configure(spark)
        self.tables_dir = tables_dir
        self._docs = docs

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def docs(self) -> DataFrame:
        """Landing documents as an incremental load takes them: first version per path."""
        if self._docs is not None:
            return self._docs
        return loaded_versions(self.raw("landing_docs"))

    def feed(self, source: str, endpoint: str) -> DataFrame:
        """Documents of one feed; the filter comes first, so the scan reads only that feed."""
        if self._docs is not None:
            return feed(self._docs, source, endpoint)
        return loaded_versions(feed(self.raw("landing_docs"), source, endpoint))

    # curated tables
    def dim_season(self):
        return C.dim_season(self.feed("ladder", "seasons"))

    def dim_patch(self):
        return C.dim_patch(self.feed("ladder", "patches"))

    def balance_frames(self):
        return C.balance_frames(self.raw("balance_reports"))

    def team_snapshots(self):
        return C.team_snapshots(self.raw("team_snapshots"))

    def dim_character(self, snapshots=None):
        return C.dim_character(snapshots if snapshots is not None else self.team_snapshots())

    def activity_snapshot(self):
        return C.activity_snapshot(self.feed("ladder", "activity"))

    def tier_thresholds(self):
        return C.tier_thresholds(self.feed("ladder", "tier-thresholds"))

    def player_base(self):
        return C.player_base(self.feed("ladder", "player-base"))

    def league_composition(self):
        return C.league_composition(self.feed("official", "league"))

    def pro_matches(self):
        return C.pro_matches(self.raw("pro_matches"))

    def pro_ratings(self):
        return C.pro_ratings(self.raw("pro_ratings"))

    def dim_pro_player(self, characters=None, ratings=None):
        return C.dim_pro_player(
            characters if characters is not None else self.dim_character(),
            ratings if ratings is not None else self.pro_ratings(),
        )

    def match_history(self):
        return C.character_match_history(self.raw("character_matches"))


def _counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(table, rows) of each written table, counted from the stored files."""
    parts = [
        spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table"), F.col("count").alias("rows"))
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_curated(inputs: Inputs, root: str) -> dict[str, DataFrame]:
    """Rebuild all twelve curated tables (plus the match history) below ``root``."""
    t = {}
    t["dim_season"] = replace_table(inputs.dim_season(), root, "dim_season")
    t["dim_patch"] = replace_table(inputs.dim_patch(), root, "dim_patch")
    t["fct_balance_frame"] = replace_table(inputs.balance_frames(), root, "fct_balance_frame")
    t["fct_ladder_team_snapshot"] = replace_table(inputs.team_snapshots(), root, "fct_ladder_team_snapshot")
    t["dim_character"] = replace_table(inputs.dim_character(t["fct_ladder_team_snapshot"]), root, "dim_character")
    t["fct_activity_snapshot"] = replace_table(inputs.activity_snapshot(), root, "fct_activity_snapshot")
    t["fct_tier_threshold_snapshot"] = replace_table(inputs.tier_thresholds(), root, "fct_tier_threshold_snapshot")
    t["fct_player_base"] = replace_table(inputs.player_base(), root, "fct_player_base")
    t["fct_league_composition"] = replace_table(inputs.league_composition(), root, "fct_league_composition")
    t["fct_pro_match"] = replace_table(inputs.pro_matches(), root, "fct_pro_match")
    t["fct_pro_rating"] = replace_table(inputs.pro_ratings(), root, "fct_pro_rating")
    t["dim_pro_player"] = replace_table(
        C.dim_pro_player(t["dim_character"], t["fct_pro_rating"]), root, "dim_pro_player"
    )
    t["fct_character_match"] = replace_table(inputs.match_history(), root, "fct_character_match")
    return t


def refresh_analyses(cur: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Rebuild the analysis tables below ``root`` from stored curated tables."""
    a = {}
    frames = replace_table(A.matchup_frames(cur["fct_balance_frame"]), root, "matchup_frames")
    releases = replace_table(A.patch_releases(cur["dim_patch"]), root, "patch_releases")
    a["matchup_frames"], a["patch_releases"] = frames, releases
    a["balance_profile"] = replace_table(A.balance_profile(frames), root, "balance_profile")
    a["balance_by_game_length"] = replace_table(A.balance_by_game_length(frames), root, "balance_by_game_length")
    a["balance_season_delta"] = replace_table(
        A.balance_season_delta(a["balance_profile"], cur["dim_season"], releases), root, "balance_season_delta"
    )
    a["patch_event_study"] = replace_table(A.patch_event_study(releases, cur["fct_pro_match"]), root, "patch_event_study")
    a["map_balance_attribution"] = replace_table(A.map_balance_attribution(frames), root, "map_balance_attribution")
    snaps = cur["fct_ladder_team_snapshot"]
    a["race_migration_flow"] = replace_table(A.race_migration_flow(releases, snaps), root, "race_migration_flow")
    a["climb_rate_by_race"] = replace_table(A.climb_rate_by_race(snaps), root, "climb_rate_by_race")
    a["population_trend"] = replace_table(A.population_trend(snaps, cur["dim_character"]), root, "population_trend")
    a["pro_vs_ladder_gap"] = replace_table(
        A.pro_vs_ladder_gap(cur["dim_season"], cur["fct_pro_match"], a["balance_profile"]), root, "pro_vs_ladder_gap"
    )
    a["population_reconciliation"] = replace_table(
        A.population_reconciliation(snaps, cur["fct_league_composition"]), root, "population_reconciliation"
    )
    return a


def exports(an: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four published datasets."""
    return {
        "profile": X.export_profile(an["balance_profile"]),
        "game_length": X.export_game_length(an["balance_by_game_length"]),
        "season_delta": X.export_season_delta(an["balance_season_delta"]),
        "patch_event": X.export_patch_event(an["patch_event_study"]),
    }


def refresh_opponents(inputs: Inputs, root: str, as_of: datetime = L.DEFAULT_AS_OF, days: int = 30) -> dict[str, DataFrame]:
    """Opponent analysis for every analysed player, written below ``root``."""
    o = {}
    recent = replace_table(L.recent_matches(inputs.raw("character_matches")), root, "recent_matches")
    daily = replace_table(L.daily_ratings(inputs.raw("rating_histories"), as_of, days), root, "daily_ratings")
    o["recent_matches"], o["daily_ratings"] = recent, daily
    o["rating_change"] = replace_table(L.rating_change(daily), root, "rating_change")
    o["head_to_head"] = replace_table(L.head_to_head(L.opponent_pairs(recent)), root, "head_to_head")
    o["main_team"] = replace_table(L.main_team(recent), root, "main_team")
    o["opponent_table"] = replace_table(L.opponent_table(o["head_to_head"], o["rating_change"]), root, "opponent_table")
    o["player_trend"] = replace_table(L.player_trend(o["main_team"], o["rating_change"], recent), root, "player_trend")
    o["opponent_race_summary"] = replace_table(L.opponent_race_summary(o["opponent_table"]), root, "opponent_race_summary")
    o["rating_comparison"] = replace_table(
        L.rating_comparison(o["opponent_table"], o["player_trend"], daily), root, "rating_comparison"
    )
    return o


def daily_refresh(spark: SparkSession, tables_dir: str, root: str) -> dict[str, str]:
    """Incremental load, feed report, full curation, analyses and exports below ``root``.

    Call it again with the same ``root`` for the next day or after a stop: the raw tables
    and the load's progress stay there, so nothing is loaded twice. Every call rebuilds the
    later layers in a folder of its own below ``root/runs``, named by its UTC start time
    (``newest_run`` finds the latest that was finished), and adds a publication to ``root/site``, whose newest complete one readers show.
    """
    configure(spark)
    raw_root = f"{root}/raw"
    load_incremental(read_stream(spark, tables_dir, "landing_docs"), raw_root, f"{root}/_checkpoints/raw")
    inputs = Inputs(spark, tables_dir, docs=read_raw(spark, raw_root))
    site, root = f"{root}/site", f"{root}/runs/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    replace_table(feed_report(inputs.docs), root, "raw_feed_report")
    cur = refresh_curated(inputs, f"{root}/curated")
    an = refresh_analyses(cur, f"{root}/analysis")
    published = publish(exports(an), new_publication(site))
    spark.range(1).write.parquet(f"{root}/done")
    written = {"raw": raw_root, "raw_feed_report": f"{root}/raw_feed_report"}
    written.update({f"curated.{k}": f"{root}/curated/{k}" for k in cur})
    written.update({f"analysis.{k}": f"{root}/analysis/{k}" for k in an})
    written.update({f"web.{k}": v for k, v in published.items()})
    return written


def newest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest finished ``daily_refresh`` below ``root``: its ``curated`` and ``analysis`` tables.

    ``done`` is written last, so a run that has it is complete. Raises where there is none yet.
    """
    done = spark.read.parquet(f"{root.rstrip('/')}/runs/*/done").select("_metadata.file_path")
    return done.agg(F.max("file_path")).first()[0].rsplit("/done/", 1)[0]


def written_counts(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    return _counts(spark, {k: f"{root}/{k}" for k in tables})
