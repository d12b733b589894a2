"""Analysis tables: balance, patch effects, migration, climb rates and population.

Rates are always pooled from summed counts, never averaged. Band and interval
joins are rewritten as equi-joins on a day key over the small, expanded dimension
side (see ``operators.joins``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderscope.functions.domain import (
    league_name,
    matchup,
    rate,
    rates_differ,
    wilson_high,
    wilson_low,
    with_wilson,
)
from ladderscope.operators.aggregates import approx_quartiles, quartiles, sorted_join, split_quartiles
from ladderscope.operators.dedup import latest_per_key
from ladderscope.operators.joins import day_band, interval_days, previous_period_join
from ladderscope.operators.reshape import unpivot_present
from ladderscope.operators.windows import pool_share
from ladderscope.plans.curated import FRAME_KEYS, frame_order, resolved_frames

SLICE = ["season_bnet_id", "region", "league", "matchup"]
LADDER_LEAGUES = ["GRANDMASTER", "MASTER", "DIAMOND"]


def matchup_frames(frames: DataFrame) -> DataFrame:
    """Balance frames with their matchup; mirror matches and unknown races removed."""
    return frames.where(
        F.col("race").isNotNull() & F.col("versus_race").isNotNull() & (F.col("race") != F.col("versus_race"))
    ).select(
        "season_bnet_id", "region", "league", "tier", "map_id", "map_name", "race", "versus_race",
        "frame_number", "wins", "games", matchup("race", "versus_race").alias("matchup"),
    )


def patch_releases(patches: DataFrame) -> DataFrame:
    """Regional release times of versus patches, one row per patch and region."""
    versus = patches.where(F.col("is_versus"))
    return unpivot_present(
        versus,
        ["patch_id", "version"],
        {"release_us": "US", "release_eu": "EU", "release_kr": "KR"},
        "region",
        "release_ts",
    ).select("patch_id", "region", "version", "release_ts")


def balance_profile(frames: DataFrame) -> DataFrame:
    """Win rate per slice with a Wilson interval, over all tiers, maps and minutes."""
    pooled = frames.groupBy(*SLICE).agg(F.sum("wins").alias("wins"), F.sum("games").alias("games"))
    return with_wilson(pooled)


def balance_by_game_length(frames: DataFrame, max_minute: int = 60) -> DataFrame:
    """Win rate per slice and known game minute up to ``max_minute``."""
    known = frames.where(F.col("frame_number").isNotNull() & (F.col("frame_number") <= max_minute))
    pooled = known.groupBy(*SLICE, F.col("frame_number").alias("game_minute")).agg(
        F.sum("wins").alias("wins"), F.sum("games").alias("games")
    )
    return with_wilson(pooled)


def winrate_between_reports(reports: DataFrame) -> DataFrame:
    """Win rate of each matchup in the games played between one balance report and the next.

    Reports count from the season's start, so games are dated by growth. A frame grows where a
    later day's report has a new version of it; these changes add up to the growth of its
    matchup. Every report day from a matchup's first frames on has a row, also without growth.
    """
    league = ["season_bnet_id", "region", "league"]
    day = F.to_date("ingest_ts").alias("report_date")
    frames = resolved_frames(reports).where(F.col("race") != F.col("versus_race")).withColumn("report_date", day)
    versions = latest_per_key(frames, [*FRAME_KEYS, "report_date"], frame_order())
    earlier = Window.partitionBy(*FRAME_KEYS).orderBy("report_date")

    def growth(measure: str) -> F.Column:
        count = F.coalesce(measure, F.lit(0))
        return (count - F.lag(count, 1, 0).over(earlier)).alias(measure)

    changes = versions.select(*league, "report_date", matchup("race", "versus_race").alias("matchup"), growth("wins"), growth("games"))
    grown = changes.groupBy(*league, "matchup", "report_date").agg(F.sum("wins").alias("wins"), F.sum("games").alias("games"))

    asked = F.col("request_params")
    days = reports.select(asked["season"].try_cast("int").alias("season_bnet_id"), asked["region"].alias("region"), asked["league"].alias("league"), day).distinct()
    days = days.withColumn("previous_date", F.lag("report_date").over(Window.partitionBy(*league).orderBy("report_date")))
    # one small list per league and day lets days without growth keep their rows
    first = grown.groupBy(*league, "matchup").agg(F.min("report_date").alias("first_date"))
    same = F.expr(" and ".join(f"day.{c} <=> first.{c}" for c in league))
    rows = days.alias("day").join(first.alias("first"), same & (F.col("report_date") >= F.col("first_date"))).select("day.*", "matchup")
    played = rows.withColumns({"wins": F.lit(0).cast("bigint"), "games": F.lit(0).cast("bigint")}).unionByName(grown, allowMissingColumns=True)
    summed = played.groupBy(*league, "matchup", "report_date").agg(
        F.max("previous_date").alias("previous_date"), F.sum("wins").alias("wins"), F.sum("games").alias("games")
    )
    return summed.withColumn("winrate", F.when(F.col("games") > 0, rate("wins", "games")))


def season_patches(seasons: DataFrame, releases: DataFrame) -> DataFrame:
    """Versions released in each season and region, ``start_ts <= release_ts < end_ts``.

    Both inputs are small dimensions joined on region; the range stays a filter.
    """
    s, r = seasons.alias("s"), releases.alias("r")
    inside = s.join(
        r,
        (F.col("s.region") == F.col("r.region"))
        & (F.col("r.release_ts") >= F.col("s.start_ts"))
        & (F.col("r.release_ts") < F.col("s.end_ts")),
        "inner",
    )
    return inside.groupBy(F.col("s.season_bnet_id").alias("season_bnet_id"), F.col("s.region").alias("region")).agg(
        sorted_join(F.col("r.version"), [F.col("r.release_ts"), F.col("r.version")]).alias("patches_in_season")
    )


def balance_season_delta(profile: DataFrame, seasons: DataFrame, releases: DataFrame) -> DataFrame:
    """Change of each slice's win rate from the previous season, with its significance."""
    cur = profile.select(*SLICE, "wins", "games", "winrate")
    pairs = previous_period_join(
        cur, ["region", "league", "matchup"], "season_bnet_id", ["wins", "games", "winrate"]
    )
    deltas = pairs.select(
        *SLICE,
        F.col("winrate_prev"),
        F.col("games_prev"),
        F.col("winrate").alias("winrate_cur"),
        F.col("games").alias("games_cur"),
        (F.col("winrate") - F.col("winrate_prev")).alias("winrate_delta"),
        rates_differ("wins_prev", "games_prev", "wins", "games").alias("delta_significant"),
    )
    listed = season_patches(seasons, releases)
    return deltas.join(listed, ["season_bnet_id", "region"], "left")


def _phase_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    pre, post = F.col("phase") == "pre", F.col("phase") == "post"
    return df.groupBy(*keys).agg(
        F.count_if(pre).alias("games_pre"),
        F.count_if(pre & F.col("is_win")).alias("wins_pre"),
        F.count_if(post).alias("games_post"),
        F.count_if(post & F.col("is_win")).alias("wins_post"),
    )


def patch_event_study(releases: DataFrame, pro_sides: DataFrame, days: int = 28, region: str = "EU") -> DataFrame:
    """Professional win rate of each matchup in the ``days`` before and after each release.

    Each release becomes ``2 * days`` dated rows; series join on their date. Patches
    sharing version and release time count their series once each.
    """
    band = day_band(
        releases.where(F.col("region") == region).select("version", "release_ts"),
        F.to_date("release_ts"),
        days,
        day="match_date",
    )
    sides = pro_sides.where(F.col("race") != F.col("versus_race")).select(
        "match_date", matchup("race", "versus_race").alias("matchup"), "is_win"
    )
    counts = _phase_counts(band.join(sides, "match_date", "inner"), ["version", "release_ts", "matchup"])
    counts = counts.where((F.col("games_pre") > 0) & (F.col("games_post") > 0))
    return counts.select(
        "version",
        "release_ts",
        "matchup",
        "games_pre",
        rate("wins_pre", "games_pre").alias("winrate_pre"),
        wilson_low("wins_pre", "games_pre").alias("ci_low_pre"),
        wilson_high("wins_pre", "games_pre").alias("ci_high_pre"),
        "games_post",
        rate("wins_post", "games_post").alias("winrate_post"),
        wilson_low("wins_post", "games_post").alias("ci_low_post"),
        wilson_high("wins_post", "games_post").alias("ci_high_post"),
        (rate("wins_post", "games_post") - rate("wins_pre", "games_pre")).alias("winrate_delta"),
        rates_differ("wins_pre", "games_pre", "wins_post", "games_post").alias("delta_significant"),
    )


def patch_findings(
    season_delta: DataFrame, seasons: DataFrame, releases: DataFrame, event_study: DataFrame, matchups: Sequence[str]
) -> DataFrame:
    """In how many slices each matchup rose or fell around each patch, and how far.

    A ladder slice counts for every version released in its region during its season, once
    each; professional series form the league ``PRO``.
    """
    measures = ["matchup", "winrate_delta", "delta_significant"]
    s, r = seasons.alias("s"), releases.alias("r")
    in_season = (F.col("r.release_ts") >= F.col("s.start_ts")) & (F.col("r.release_ts") < F.col("s.end_ts"))
    released = (
        s.join(r, (F.col("s.region") == F.col("r.region")) & in_season)
        .select("s.season_bnet_id", "s.region", "r.version")
        .distinct()
    )
    ladder = season_delta.join(released, ["season_bnet_id", "region"]).select("version", "league", *measures)
    slices = ladder.unionByName(event_study.select("version", F.lit("PRO").alias("league"), *measures))
    return slices.where(F.col("matchup").isin(*matchups)).groupBy("version", "league", "matchup").agg(
        F.count(F.lit(1)).alias("slices"),
        F.count_if(F.col("winrate_delta") > 0).alias("rose"),
        F.count_if(F.col("winrate_delta") < 0).alias("fell"),
        F.count_if("delta_significant").alias("significant"),
        F.min("winrate_delta").alias("delta_min"),
        F.max("winrate_delta").alias("delta_max"),
    )


def map_balance_attribution(frames: DataFrame) -> DataFrame:
    """How far each map pulls its slice's pooled win rate, and its share of games."""
    per_map = frames.groupBy(*SLICE, "map_id", "map_name").agg(
        F.sum("wins").alias("wins"), F.sum("games").alias("games")
    )
    pooled = pool_share(per_map, SLICE, "wins", "games")
    map_rate = rate("wins", "games")
    pool_rate = rate("pool_wins", "pool_games")
    return pooled.select(
        *SLICE,
        "map_id",
        "map_name",
        "wins",
        "games",
        map_rate.alias("map_winrate"),
        pool_rate.alias("pool_winrate"),
        (map_rate - pool_rate).alias("map_deviation"),
        rate("games", "pool_games").alias("games_share"),
    )


def map_balance_trend(frames: DataFrame, seasons: DataFrame, releases: DataFrame) -> DataFrame:
    """Change of each map's pull on a matchup from the previous season, with its patches.

    A map's pull is its win rate minus the rate of all maps of its slice. Only seasons that
    follow each other are compared. A map goes by the greatest name it has in any season.
    """
    per_map = frames.groupBy(*SLICE, "map_id").agg(F.sum("wins").alias("wins"), F.sum("games").alias("games"))
    pooled = pool_share(per_map, SLICE, "wins", "games")
    pull = F.try_divide("wins", "games") - F.try_divide("pool_wins", "pool_games")
    pulls = pooled.select(*SLICE, "map_id", "games", pull.alias("deviation"))
    keys = ["region", "league", "matchup", "map_id"]
    pairs = previous_period_join(pulls, keys, "season_bnet_id", ["games", "deviation"])
    names = frames.groupBy("map_id").agg(F.max("map_name").alias("map_name"))
    listed = season_patches(seasons, releases)
    return pairs.join(names, "map_id", "left").join(listed, ["season_bnet_id", "region"], "left").select(
        *SLICE,
        "map_id",
        "map_name",
        "deviation_prev",
        "games_prev",
        F.col("deviation").alias("deviation_cur"),
        F.col("games").alias("games_cur"),
        (F.col("deviation") - F.col("deviation_prev")).alias("deviation_change"),
        "patches_in_season",
    )


def league_transition_matrix(snapshots: DataFrame) -> DataFrame:
    """Teams by their league at the end of a season and at the end of the next one.

    Each team and season is first reduced to its latest league, map-side. Every such row
    then counts for the season it ends and for the one before, so one grouping by team and
    season pairs them without a join.
    """
    last = snapshots.groupBy("team_id", "season_bnet_id").agg(F.max(F.struct("snapshot_date", "league")).alias("last"))
    sides = last.select(
        "team_id",
        F.explode(
            F.array(
                F.struct(F.col("season_bnet_id").alias("season"), F.col("last.league").alias("league"), F.lit(True).alias("is_from")),
                F.struct((F.col("season_bnet_id") - 1).alias("season"), F.col("last.league").alias("league"), F.lit(False).alias("is_from")),
            )
        ).alias("side"),
    ).select("team_id", "side.*")
    pairs = sides.groupBy("team_id", "season").agg(
        F.count("*").alias("sides"),
        F.max(F.when(F.col("is_from"), F.col("league"))).alias("league_from"),
        F.max(F.when(~F.col("is_from"), F.col("league"))).alias("league_to"),
    )
    both = pairs.where("sides = 2 and season is not null and team_id is not null")
    return both.groupBy(F.col("season").alias("season_bnet_id"), "league_from", "league_to").agg(F.count("*").alias("teams"))


def race_migration_flow(releases: DataFrame, snapshots: DataFrame, days: int = 28) -> DataFrame:
    """Characters switching, starting or stopping their main race around each release.

    Main race per phase = race with the most games (ties to the greatest name).
    Patches sharing a version merge: their games add up per character.
    """
    band = day_band(
        releases.select("version", "region", "release_ts"), F.to_date("release_ts"), days, day="snapshot_date"
    )
    active = snapshots.where(F.col("race").isNotNull() & (F.col("games_delta") > 0)).select(
        "region", "snapshot_date", "character_id", "race", "games_delta"
    )
    joined = band.join(active, ["region", "snapshot_date"], "inner")
    per_race = joined.groupBy("version", "region", "character_id", "phase", "race").agg(
        F.sum("games_delta").alias("games")
    )
    main = per_race.groupBy("version", "region", "character_id", "phase").agg(
        F.max_by("race", F.struct("games", "race")).alias("race")
    )
    per_char = main.groupBy("version", "region", "character_id").agg(
        F.max(F.when(F.col("phase") == "pre", F.col("race"))).alias("race_pre"),
        F.max(F.when(F.col("phase") == "post", F.col("race"))).alias("race_post"),
    )
    return per_char.groupBy(
        "version",
        "region",
        F.coalesce("race_pre", F.lit("NEW")).alias("race_from"),
        F.coalesce("race_post", F.lit("CHURN")).alias("race_to"),
    ).agg(F.count(F.lit(1)).alias("character_count"))


def _team_month_gains(snapshots: DataFrame, min_games: int) -> DataFrame:
    rows = snapshots.where(F.col("race").isNotNull()).withColumn("month", F.trunc("snapshot_date", "month"))
    per_team = rows.groupBy("month", "region", "league", "race", "team_id").agg(
        (F.max_by("rating", "snapshot_date") - F.min_by("rating", "snapshot_date")).alias("rating_gain"),
        F.sum("games_delta").alias("games"),
    )
    kept = per_team.where(F.col("games") >= min_games)
    return kept.withColumn("value", F.col("rating_gain") / F.col("games") * F.lit(30))


def climb_rate_by_race(snapshots: DataFrame, min_games: int = 10) -> DataFrame:
    """Exact quartiles of monthly rating gain per 30 games by month, region, league, race."""
    gains = _team_month_gains(snapshots, min_games)
    q = split_quartiles(gains, ["month", "region", "league", "race"], "value")
    return q.select(
        "month", "region", "league", "race",
        F.col("rows").alias("teams"),
        F.col("q")[0].alias("gain_per_30games_p25"),
        F.col("q")[1].alias("gain_per_30games_p50"),
        F.col("q")[2].alias("gain_per_30games_p75"),
    )


def approx_climb_quartiles(snapshots: DataFrame, min_games: int = 10, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the climb-rate view from a bounded-memory quantile sketch."""
    gains = _team_month_gains(snapshots, min_games)
    q = gains.groupBy("month", "region", "league", "race").agg(
        F.count(F.lit(1)).alias("teams"), approx_quartiles("value", accuracy).alias("q")
    )
    return q.select(
        "month", "region", "league", "race", "teams",
        F.col("q")[0].alias("gain_p25_est"),
        F.col("q")[1].alias("gain_p50_est"),
        F.col("q")[2].alias("gain_p75_est"),
    )


def _league_group() -> F.Column:
    return F.when(F.col("league").isin("MASTER", "GRANDMASTER"), F.lit("MASTER+")).otherwise(F.col("league"))


def _active_characters(snapshots: DataFrame, characters: DataFrame) -> DataFrame:
    """Active rows (known race, games played) reduced to one row per group and character."""
    active = snapshots.where((F.col("games_delta") > 0) & F.col("race").isNotNull())
    firsts = characters.select("character_id", "first_seen")
    joined = active.join(firsts, "character_id", "inner")
    return joined.groupBy(
        F.col("snapshot_date").alias("date"), "region", _league_group().alias("league_group"), "race", "character_id"
    ).agg(
        F.sum("games_delta").alias("games"),
        F.max(F.col("first_seen") == F.col("snapshot_date")).alias("is_new"),
    )


def population_trend(snapshots: DataFrame, characters: DataFrame) -> DataFrame:
    """Daily active and new characters and games played by region, league group and race.

    Rows are first reduced to one per group and character (partial aggregation
    happens map-side), so the distinct counts become plain counts.
    """
    per_char = _active_characters(snapshots, characters)
    return per_char.groupBy("date", "region", "league_group", "race").agg(
        F.count(F.lit(1)).alias("active_characters"),
        F.sum("games").alias("games_played"),
        F.count_if(F.col("is_new")).alias("new_characters"),
    )


def approx_active_characters(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Population trend with a HyperLogLog estimate of active characters.

    One pass with mergeable sketches; no per-character intermediate table.
    """
    active = snapshots.where((F.col("games_delta") > 0) & F.col("race").isNotNull() & F.col("character_id").isNotNull())
    return active.groupBy(
        F.col("snapshot_date").alias("date"), "region", _league_group().alias("league_group"), "race"
    ).agg(
        F.approx_count_distinct("character_id", rsd).cast("double").alias("active_characters_est"),
        F.sum("games_delta").alias("games_played"),
    )


def pro_vs_ladder_gap(seasons: DataFrame, pro_sides: DataFrame, profile: DataFrame, pooled: bool = False) -> DataFrame:
    """Professional win rate per season and matchup against the ladder's top leagues.

    Series fall into EU season dates, half-open. Each ladder rate is the best
    region's (``pooled=True`` pools the regions' counts instead).
    """
    days = interval_days(
        seasons.where(F.col("region") == "EU").select("season_bnet_id", "start_ts", "end_ts"),
        F.to_date("start_ts"),
        F.to_date("end_ts"),
        day="match_date",
    ).select("season_bnet_id", "match_date")
    sides = pro_sides.where(F.col("race") != F.col("versus_race")).select(
        "match_date", matchup("race", "versus_race").alias("matchup"), "is_win"
    )
    pro = days.join(sides, "match_date", "inner").groupBy("season_bnet_id", "matchup").agg(
        F.count(F.lit(1)).alias("pro_games"), F.count_if("is_win").alias("pro_wins")
    )
    if pooled:
        per_league = profile.groupBy("season_bnet_id", "matchup", "league").agg(
            rate(F.sum("wins"), F.sum("games")).alias("winrate")
        )
    else:
        per_league = profile.select("season_bnet_id", "matchup", "league", "winrate")
    ladder = per_league.groupBy("season_bnet_id", "matchup").agg(
        *[
            F.max(F.when(F.col("league") == lg, F.col("winrate"))).alias(name)
            for lg, name in [("GRANDMASTER", "gm_winrate"), ("MASTER", "masters_winrate"), ("DIAMOND", "diamond_winrate")]
        ]
    )
    joined = pro.join(ladder, ["season_bnet_id", "matchup"], "inner")
    pro_rate = rate("pro_wins", "pro_games")
    return joined.select(
        "season_bnet_id",
        "matchup",
        pro_rate.alias("pro_winrate"),
        "pro_games",
        "gm_winrate",
        "masters_winrate",
        "diamond_winrate",
        (pro_rate - F.col("diamond_winrate")).alias("pro_diamond_gap"),
    )


def population_reconciliation(snapshots: DataFrame, composition: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Collected teams against official member counts per day, season, region and league."""
    collected = snapshots.groupBy("snapshot_date", "season_bnet_id", "region", "league").agg(
        F.count_distinct("team_id").alias("collected_teams")
    )
    official = composition.groupBy(
        "snapshot_date",
        F.col("season_id").alias("season_bnet_id"),
        F.upper("region").alias("region"),
        league_name(F.col("league_id")).alias("league"),
    ).agg(F.sum("player_count").alias("official_players"))
    joined = collected.join(official, ["snapshot_date", "season_bnet_id", "region", "league"], "inner")
    gap = F.try_divide(
        (F.col("collected_teams") - F.col("official_players")).cast("double"), F.col("official_players").cast("double")
    )
    return joined.select(
        "snapshot_date",
        "season_bnet_id",
        "region",
        "league",
        "collected_teams",
        "official_players",
        gap.alias("relative_gap"),
        (F.abs(gap) <= F.lit(tolerance)).alias("within_tolerance"),
    )


# ---------------------------------------------------------------- ladder summaries


def latest_season_teams(snapshots: DataFrame) -> DataFrame:
    """Snapshots of the highest season present, the one the collectors target."""
    top = snapshots.agg(F.max("season_bnet_id").alias("season_bnet_id"))
    return snapshots.join(F.broadcast(top), "season_bnet_id", "inner")


def rating_distribution_by_league(snapshots: DataFrame) -> DataFrame:
    """Rating quartiles of teams at their last snapshot of each season."""
    last = latest_per_key(snapshots, ["team_id", "season_bnet_id"], [F.col("snapshot_date").desc()])
    q = last.groupBy("season_bnet_id", "region", "league").agg(
        F.count(F.lit(1)).alias("teams"),
        F.min("rating").alias("rating_min"),
        quartiles("rating").alias("q"),
        F.max("rating").alias("rating_max"),
    )
    return q.select(
        "season_bnet_id", "region", "league", "teams", "rating_min",
        F.col("q")[0].alias("rating_p25"), F.col("q")[1].alias("rating_p50"), F.col("q")[2].alias("rating_p75"),
        "rating_max",
    )


def character_career_summary(snapshots: DataFrame) -> DataFrame:
    """Per character: seasons, teams and races played, games, peak and latest rating.

    Seasons and teams are counted as distinct values with partial aggregation, so a
    character with a very long history is never gathered into one set; the races
    of a character are at most four, collected per group.
    """
    rows = snapshots.where(F.col("character_id").isNotNull())
    agg = rows.groupBy("character_id").agg(
        F.count_distinct("season_bnet_id").alias("seasons"),
        F.count_distinct("team_id").alias("teams"),
        F.sort_array(F.collect_set("race")).alias("races"),
        F.sum("games_delta").alias("total_games"),
        F.max("rating").alias("peak_rating"),
        F.max_by("rating", F.struct("snapshot_date", "team_id")).alias("last_rating"),
    )
    return agg


def map_pool_by_season(frames: DataFrame) -> DataFrame:
    """Maps played each season: name, regions and non-mirror games."""
    return frames.groupBy("season_bnet_id", "map_id").agg(
        F.max("map_name").alias("map_name"),
        F.size(F.collect_set("region")).cast("bigint").alias("regions"),
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins_first"),
    )


def pro_ladder_activity(snapshots: DataFrame, pro_players: DataFrame) -> DataFrame:
    """Monthly ladder activity of professional players with their rated-player link."""
    rows = snapshots.where(F.col("pro_id").isNotNull())
    monthly = rows.groupBy("pro_id", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.count_distinct("character_id").alias("characters"),
        F.coalesce(F.sum("games_delta"), F.lit(0)).cast("bigint").alias("games"),
        F.max("rating").alias("peak_rating"),
    )
    links = pro_players.groupBy("pro_id").agg(F.max("rated_player_id").alias("rated_player_id"))
    return monthly.join(links, "pro_id", "left")
