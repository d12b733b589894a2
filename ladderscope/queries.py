"""One entry point per published query: ``query(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the raw input tables (``landing_docs``, ``balance_reports``,
``team_snapshots``, ``character_matches``, ``rating_histories``, ``pro_matches``,
``pro_ratings``), one Parquet dataset each. Queries whose job is to write a table
write it below a fresh folder of the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return the table as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderscope import pipeline
from ladderscope.plans import analyses as A
from ladderscope.plans import curated as C
from ladderscope.plans import ladder_matches as M
from ladderscope.plans import opponents as L
from ladderscope.plans import persons, quarantine
from ladderscope.plans import serving as X
from ladderscope.session import new_run_root
from ladderscope.sources import export, landing, replay
from ladderscope.sources.feeds import feed_report
from ladderscope.sources.feeds import fetch_gaps as find_gaps
from ladderscope.sources.tables import RAW_TABLES, read_stream, replace_table

Inputs = pipeline.Inputs


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, new_run_root(spark, name), name)


# ---------------------------------------------------------------- raw feeds


def load_raw_feeds(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Incrementally load landing file versions into one raw table per feed.

    Given the ``root`` of an earlier load, only what is new since then is loaded.
    """
    root = root or new_run_root(spark, "load_raw_feeds")
    landing.load_incremental(read_stream(spark, tables_dir, "landing_docs"), f"{root}/raw", f"{root}/_checkpoint")
    return landing.read_raw(spark, f"{root}/raw")


def write_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loaded documents as gzipped JSON envelopes and list where each went."""
    root = new_run_root(spark, "write_landing_files")
    landing.write_landing(Inputs(spark, tables_dir).docs, root)
    return landing.read_landing(spark, root).select("_file", "source", "endpoint", "dt", "hh")


def replay_daily_loads(spark: SparkSession, tables_dir: str, root: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Per day and feed: files that the day's load added, and known ones it passed over.

    Given the ``root`` of an earlier call, only days after its last one are loaded.
    """
    root = root or new_run_root(spark, "daily_loads")
    replay.load_days(Inputs(spark, tables_dir).raw("landing_docs"), root, until)
    return replay.load_reports(spark, root).drop("step")


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set records with faults aside, and count the faults of every landing file."""
    root = new_run_root(spark, "quarantine")
    bad = quarantine.bad_records(Inputs(spark, tables_dir).raw)
    return quarantine.fault_counts({name: replace_table(rows, root, name) for name, rows in bad.items()})


def validate_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: loaded documents, null and empty payloads, last ingest time."""
    return _store(spark, feed_report(Inputs(spark, tables_dir).docs), "raw_feed_report")


def fetch_gaps(spark: SparkSession, tables_dir: str, until: dt.datetime = L.DEFAULT_AS_OF) -> DataFrame:
    """Days and hours for which a feed should have a landing file and has none."""
    inputs = Inputs(spark, tables_dir)
    return find_gaps([inputs.raw(name) for name in RAW_TABLES], until)


# ---------------------------------------------------------------- curated tables


def build_dim_season(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).dim_season(), "dim_season")


def build_dim_patch(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).dim_patch(), "dim_patch")


def build_balance_frames(spark, tables_dir):
    t = _store(spark, Inputs(spark, tables_dir).balance_frames(), "fct_balance_frame")
    return t.drop("ingest_ts", "_file")


def build_team_snapshots(spark, tables_dir):
    t = _store(spark, Inputs(spark, tables_dir).team_snapshots(), "fct_ladder_team_snapshot")
    return t.select(*C.TEAM_SNAPSHOT_COLUMNS)


def build_dim_character(spark, tables_dir):
    t = _store(spark, Inputs(spark, tables_dir).dim_character(), "dim_character")
    return t.select(*C.DIM_CHARACTER_COLUMNS)


def build_character_history(spark, tables_dir):
    """Every name and professional identity of each character, with the dates it held."""
    return _store(spark, C.character_history(Inputs(spark, tables_dir).team_snapshots()), "character_history")


def link_player_accounts(spark, tables_dir):
    """The person behind each character, found through shared battle tags and professional ids."""
    inputs, root = Inputs(spark, tables_dir), new_run_root(spark, "persons")
    ties = persons.account_ties(inputs.raw("team_snapshots"), inputs.raw("character_matches"))
    linked = persons.link_persons(ties, lambda df, name: replace_table(df, root, name))
    return replace_table(linked, root, "character_persons")


def build_activity_snapshot(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).activity_snapshot(), "fct_activity_snapshot").drop("_file")


def build_tier_thresholds(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).tier_thresholds(), "fct_tier_threshold_snapshot")


def build_player_base(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).player_base(), "fct_player_base")


def build_league_composition(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).league_composition(), "fct_league_composition")


def build_pro_matches(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).pro_matches(), "fct_pro_match")


def build_pro_ratings(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).pro_ratings(), "fct_pro_rating")


def build_dim_pro_player(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).dim_pro_player(), "dim_pro_player")


def dedupe_character_matches(spark, tables_dir):
    return _store(spark, Inputs(spark, tables_dir).match_history(), "fct_character_match")


def latest_season_teams(spark, tables_dir):
    rows = A.latest_season_teams(Inputs(spark, tables_dir).team_snapshots())
    return rows.select("team_id", "snapshot_date", "season_bnet_id", "region", "league", "race", "rating", "games_delta")


# ---------------------------------------------------------------- balance analyses


def _frames(spark, tables_dir):
    return A.matchup_frames(Inputs(spark, tables_dir).balance_frames())


def _releases(inputs: Inputs):
    return A.patch_releases(inputs.dim_patch())


def matchup_frames(spark, tables_dir):
    return _frames(spark, tables_dir)


def patch_releases(spark, tables_dir):
    return _releases(Inputs(spark, tables_dir))


def balance_profile(spark, tables_dir):
    return _store(spark, A.balance_profile(_frames(spark, tables_dir)), "balance_profile")


def balance_by_game_length(spark, tables_dir):
    return _store(spark, A.balance_by_game_length(_frames(spark, tables_dir)), "balance_by_game_length")


def _season_delta(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    profile = A.balance_profile(A.matchup_frames(inputs.balance_frames()))
    return A.balance_season_delta(profile, inputs.dim_season(), _releases(inputs))


def balance_season_delta(spark, tables_dir):
    return _store(spark, _season_delta(spark, tables_dir), "balance_season_delta")


def _event_study(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    return A.patch_event_study(_releases(inputs), inputs.pro_matches())


def patch_event_study(spark, tables_dir):
    return _store(spark, _event_study(spark, tables_dir), "patch_event_study")


def winrate_between_reports(spark, tables_dir):
    """Ladder win rates dated by the growth from one balance report to the next."""
    return _store(spark, A.winrate_between_reports(Inputs(spark, tables_dir).raw("balance_reports")), "winrate_between_reports")


def patch_effect_by_league(spark, tables_dir):
    """Ladder win rate of each matchup before and after each patch, by region and league."""
    inputs = Inputs(spark, tables_dir)
    sides = M.match_sides(inputs.raw("character_matches"))
    return _store(spark, M.patch_effect_by_league(sides, inputs.team_snapshots(), _releases(inputs)), "patch_effect_by_league")


def balance_at_equal_rating(spark, tables_dir):
    """Each canonical matchup's win rate between equally rated ladder players."""
    counts = M.rating_gap_counts(M.match_sides(Inputs(spark, tables_dir).raw("character_matches")))
    return M.balance_at_equal_rating(_store(spark, counts, "rating_gaps"))


def patch_findings(spark, tables_dir):
    """How many ladder and professional slices of each matchup rose or fell with each patch."""
    inputs = Inputs(spark, tables_dir)
    releases = _releases(inputs)
    delta, study = _season_delta(spark, tables_dir), _event_study(spark, tables_dir)
    return _store(spark, A.patch_findings(delta, inputs.dim_season(), releases, study, X.CANONICAL), "patch_findings")


def map_balance_attribution(spark, tables_dir):
    return _store(spark, A.map_balance_attribution(_frames(spark, tables_dir)), "map_balance_attribution")


def map_balance_trend(spark, tables_dir):
    """How each map's pull on a matchup changed between consecutive seasons."""
    inputs = Inputs(spark, tables_dir)
    return _store(spark, A.map_balance_trend(_frames(spark, tables_dir), inputs.dim_season(), _releases(inputs)), "map_balance_trend")


def league_transition_matrix(spark, tables_dir):
    """How many teams moved between leagues from one season's end to the next one's."""
    return A.league_transition_matrix(Inputs(spark, tables_dir).team_snapshots())


def race_migration_flow(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    # stored first, the few releases are known to be small and reach the snapshots by broadcast
    releases = _store(spark, _releases(inputs), "patch_releases")
    return _store(spark, A.race_migration_flow(releases, inputs.team_snapshots()), "race_migration_flow")


def climb_rate_by_race(spark, tables_dir):
    return _store(spark, A.climb_rate_by_race(Inputs(spark, tables_dir).team_snapshots()), "climb_rate_by_race")


def approx_climb_quartiles(spark, tables_dir):
    return A.approx_climb_quartiles(Inputs(spark, tables_dir).team_snapshots())


def population_trend(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    snaps = inputs.team_snapshots()
    return _store(spark, A.population_trend(snaps, inputs.dim_character(snaps)), "population_trend")


def approx_active_characters(spark, tables_dir):
    return A.approx_active_characters(Inputs(spark, tables_dir).team_snapshots())


def pro_vs_ladder_gap(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    profile = A.balance_profile(A.matchup_frames(inputs.balance_frames()))
    gap = A.pro_vs_ladder_gap(inputs.dim_season(), inputs.pro_matches(), profile)
    return _store(spark, gap, "pro_vs_ladder_gap")


def population_reconciliation(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    return A.population_reconciliation(inputs.team_snapshots(), inputs.league_composition())


def rating_distribution_by_league(spark, tables_dir):
    return A.rating_distribution_by_league(Inputs(spark, tables_dir).team_snapshots())


def character_career_summary(spark, tables_dir):
    return A.character_career_summary(Inputs(spark, tables_dir).team_snapshots())


def map_pool_by_season(spark, tables_dir):
    return A.map_pool_by_season(_frames(spark, tables_dir))


def pro_ladder_activity(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    snaps = inputs.team_snapshots()
    return A.pro_ladder_activity(snaps, inputs.dim_pro_player(inputs.dim_character(snaps)))


# ---------------------------------------------------------------- professional results


# ---------------------------------------------------------------- exports and views


def _profile_export(spark, tables_dir):
    return X.export_profile(A.balance_profile(_frames(spark, tables_dir)))


def _length_export(spark, tables_dir):
    return X.export_game_length(A.balance_by_game_length(_frames(spark, tables_dir)))


def export_profile(spark, tables_dir):
    return _profile_export(spark, tables_dir)


def export_game_length(spark, tables_dir):
    return _length_export(spark, tables_dir)


def export_season_delta(spark, tables_dir):
    return X.export_season_delta(_season_delta(spark, tables_dir))


def export_patch_event(spark, tables_dir):
    return X.export_patch_event(_event_study(spark, tables_dir))


def web_datasets(inputs: Inputs, root: str) -> dict[str, DataFrame]:
    """The four exports of the web pages.

    The matchup frames and the profile feed three of them, so they are written once below
    ``root`` and the exports scan them from there.
    """
    frames = replace_table(A.matchup_frames(inputs.balance_frames()), root, "matchup_frames")
    profile = replace_table(A.balance_profile(frames), root, "balance_profile")
    releases = _releases(inputs)
    return {
        "profile": X.export_profile(profile),
        "game_length": X.export_game_length(A.balance_by_game_length(frames)),
        "season_delta": X.export_season_delta(A.balance_season_delta(profile, inputs.dim_season(), releases)),
        "patch_event": X.export_patch_event(A.patch_event_study(releases, inputs.pro_matches())),
    }


def publish_web_data(spark, tables_dir, site=None):
    """Publish the four exports and the metadata stamp; one row per dataset written.

    Given the ``site`` of earlier publications, this one becomes its newest.
    """
    root = new_run_root(spark, "web")
    datasets = web_datasets(Inputs(spark, tables_dir), root)
    paths = export.publish(datasets, export.new_publication(site or f"{root}/site"))
    return export.published_counts(spark, paths)


def published_records(spark: SparkSession, site: str) -> DataFrame:
    """All records that the newest complete publication of ``site`` shows."""
    newest = export.newest_publication(spark, site)
    return export.read_published(spark, newest, ["profile", "game_length", "season_delta", "patch_event"], X.PUBLISHED_TYPES)


def available_seasons(spark, tables_dir):
    return X.available_seasons(_profile_export(spark, tables_dir))


def winrate_heatmap(spark, tables_dir):
    return X.winrate_heatmap(_profile_export(spark, tables_dir))


def game_length_curves(spark, tables_dir):
    return X.game_length_curves(_length_export(spark, tables_dir))


def ranked_season_deltas(spark, tables_dir, region: str = "ALL", league: str = "GRANDMASTER"):
    return X.ranked_season_deltas(export_season_delta(spark, tables_dir), region, league)


def patch_shift_matrix(spark, tables_dir):
    return X.patch_shift_matrix(export_patch_event(spark, tables_dir))


# ---------------------------------------------------------------- opponent analysis


def _recent(spark, tables_dir):
    return L.recent_matches(Inputs(spark, tables_dir).raw("character_matches"))


def _daily(spark, tables_dir, as_of=L.DEFAULT_AS_OF, days=30):
    return L.daily_ratings(Inputs(spark, tables_dir).raw("rating_histories"), as_of, days)


def rating_form(spark, tables_dir, as_of=dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)):
    """Each team's rating and its change over the 30 and 90 days before ``as_of``."""
    return L.rating_form(Inputs(spark, tables_dir).raw("rating_histories"), as_of)


def _h2h(spark, tables_dir):
    return L.head_to_head(L.opponent_pairs(_recent(spark, tables_dir)))


def _opponent_table(spark, tables_dir, race=None, **window):
    return L.opponent_table(_h2h(spark, tables_dir), L.rating_change(_daily(spark, tables_dir, **window)), race)


def _player_trend(spark, tables_dir, **window):
    recent = _recent(spark, tables_dir)
    return L.player_trend(L.main_team(recent), L.rating_change(_daily(spark, tables_dir, **window)), recent)


def search_characters(spark, tables_dir, term: str = "ka", limit: int = 20):
    return L.search_characters(Inputs(spark, tables_dir).dim_character(), term, limit)


def recent_matches(spark, tables_dir):
    return _recent(spark, tables_dir)


def opponent_pairs(spark, tables_dir):
    return L.opponent_pairs(_recent(spark, tables_dir))


def head_to_head(spark, tables_dir):
    return _h2h(spark, tables_dir)


def main_team(spark, tables_dir):
    return L.main_team(_recent(spark, tables_dir))


def daily_ratings(spark, tables_dir, **window):
    """Daily ratings of the trailing window: ``days`` (30) up to ``as_of``."""
    return _daily(spark, tables_dir, **window)


def rating_change(spark, tables_dir, **window):
    return L.rating_change(_daily(spark, tables_dir, **window))


def opponent_table(spark, tables_dir, race=None, **window):
    return _store(spark, _opponent_table(spark, tables_dir, race, **window), "opponent_table")


def opponent_sort_orders(spark, tables_dir, **window):
    """The place of every opponent in a player's list under each column and direction."""
    table = _store(spark, _opponent_table(spark, tables_dir, **window), "opponent_table")
    return L.opponent_sort_orders(table)


def player_trend(spark, tables_dir, **window):
    return _player_trend(spark, tables_dir, **window)


def opponent_race_summary(spark, tables_dir, **window):
    return L.opponent_race_summary(_opponent_table(spark, tables_dir, **window))


def rating_comparison(spark, tables_dir, race=None, only_uid=None, **window):
    return L.rating_comparison(
        _opponent_table(spark, tables_dir, race, **window), _player_trend(spark, tables_dir, **window), _daily(spark, tables_dir, **window),
        race, only_uid,
    )


def player_match_activity(spark, tables_dir):
    return L.player_match_activity(Inputs(spark, tables_dir).match_history())


# ---------------------------------------------------------------- streaming upserts


# ---------------------------------------------------------------- jobs


def refresh_curated_tables(spark, tables_dir):
    """Rebuild all curated tables in full; one row per table with its row count."""
    root = new_run_root(spark, "curated")
    tables = pipeline.refresh_curated(Inputs(spark, tables_dir), root)
    return pipeline.written_counts(spark, root, tables)


def refresh_analysis_tables(spark, tables_dir):
    """Rebuild curated and analysis tables in full; one row per analysis table."""
    root = new_run_root(spark, "analysis")
    cur = pipeline.refresh_curated(Inputs(spark, tables_dir), f"{root}/curated")
    an = pipeline.refresh_analyses(cur, f"{root}/analysis")
    return pipeline.written_counts(spark, f"{root}/analysis", an)


def refresh_opponent_reports(spark, tables_dir, **window):
    """Opponent analysis of every analysed player; one row per written table."""
    root = new_run_root(spark, "opponents")
    tables = pipeline.refresh_opponents(Inputs(spark, tables_dir), root, **window)
    return pipeline.written_counts(spark, root, tables)


def daily_refresh(spark, tables_dir, root=None):
    """Load, curate, analyse and publish; one row per stored table or dataset.

    Give each day's call the same ``root`` to go on from the one before.
    """
    root = root or new_run_root(spark, "daily")
    written = pipeline.daily_refresh(spark, tables_dir, root)
    web = {k: v for k, v in written.items() if k.startswith("web.")}
    tables = pipeline._counts(spark, {k: v for k, v in written.items() if k not in web})
    sites = export.published_counts(spark, web).select(F.col("dataset").alias("table"), "rows")
    return tables.unionByName(sites)

