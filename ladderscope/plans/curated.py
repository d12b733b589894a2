"""Curated tables: typed, deduplicated versions of the raw feeds.

Every function takes raw DataFrames (or other curated ones) and returns a lazy
DataFrame. JSON documents are parsed with ``from_json`` into explicit schemas, so
only the needed paths are materialised, and nested lookups (films, specs, maps of a
balance report) are resolved inside the row, which needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderscope.functions.domain import league_name, race_from_uid, race_name
from ladderscope.operators.dedup import latest_per_bucket, latest_per_key
from ladderscope.operators.reshape import mirror_sides
from ladderscope.operators.windows import counter_delta

SEASONS_SCHEMA = (
    "array<struct<battlenetId:int,region:string,id:int,number:int,year:int,start:string,end:string>>"
)
PATCHES_SCHEMA = (
    "array<struct<patch:struct<id:bigint,build:bigint,version:string,versus:boolean>,"
    "releases:struct<US:string,EU:string,KR:string>>>"
)
PLAYER_BASE_SCHEMA = (
    "array<struct<season:int,playerBase:bigint,playerCount:bigint,lowActivityPlayerCount:bigint,"
    "mediumActivityPlayerCount:bigint,highActivityPlayerCount:bigint>>"
)
ACTIVITY_SCHEMA = (
    "map<string,struct<regionGamesPlayed:map<string,bigint>,leagueGamesPlayed:map<string,bigint>,"
    "raceGamesPlayed:map<string,bigint>,raceTeamCount:map<string,bigint>>>"
)
THRESHOLDS_SCHEMA = "map<string,map<string,map<string,array<int>>>>"
LEAGUE_SCHEMA = (
    "struct<tier:array<struct<id:int,min_rating:int,max_rating:int,"
    "division:array<struct<member_count:int>>>>>"
)


def newest() -> list[F.Column]:
    """Latest ingest first, the greater file name breaking ties."""
    return [F.col("ingest_ts").desc(), F.col("_file").desc()]


def _ts(text) -> F.Column:
    """ISO 8601 text to a UTC timestamp; NULL when missing or unreadable."""
    return text.try_cast("timestamp")


def _elements(docs: DataFrame, schema: str) -> DataFrame:
    """One row per element of each document's JSON array payload, with its position.

    Payloads that are no arrays give no rows; the parser would take an object for one element.
    """
    array = F.when(F.col("payload").rlike(r"^\s*\["), F.col("payload"))
    parsed = docs.select("_file", "ingest_ts", "request_params", F.from_json(array, schema).alias("doc"))
    return parsed.select("_file", "ingest_ts", "request_params", F.posexplode("doc").alias("pos", "e"))


# ---------------------------------------------------------------- dimensions


def dim_season(season_docs: DataFrame) -> DataFrame:
    """Latest known dates of each season in each region (key: season_bnet_id, region)."""
    e = _elements(season_docs, SEASONS_SCHEMA)
    rows = e.select(
        F.col("e.battlenetId").alias("season_bnet_id"),
        F.col("e.region").alias("region"),
        F.col("e.id").alias("ladder_season_id"),
        F.col("e.number").alias("season_number"),
        F.col("e.year").alias("season_year"),
        _ts(F.col("e.start")).alias("start_ts"),
        _ts(F.col("e.end")).alias("end_ts"),
        "ingest_ts",
        "_file",
        "pos",
    )
    best = latest_per_key(rows, ["season_bnet_id", "region"], [*newest(), F.col("pos").desc()])
    return best.drop("ingest_ts", "_file", "pos")


def dim_patch(patch_docs: DataFrame) -> DataFrame:
    """Latest known version of each game patch with its regional release times."""
    e = _elements(patch_docs, PATCHES_SCHEMA)
    rows = e.select(
        F.col("e.patch.id").alias("patch_id"),
        F.col("e.patch.build").alias("build"),
        F.col("e.patch.version").alias("version"),
        F.col("e.patch.versus").alias("is_versus"),
        _ts(F.col("e.releases.US")).alias("release_us"),
        _ts(F.col("e.releases.EU")).alias("release_eu"),
        _ts(F.col("e.releases.KR")).alias("release_kr"),
        "ingest_ts",
        "_file",
        "pos",
    )
    best = latest_per_key(rows, ["patch_id"], [*newest(), F.col("pos").desc()])
    return best.drop("ingest_ts", "_file", "pos")


# ---------------------------------------------------------------- balance frames


FRAME_KEYS = ["season_bnet_id", "region", "league", "tier", "map_id", "race", "versus_race", "frame_number"]


def frame_order() -> list[F.Column]:
    """Which of two frames of one key counts: that of the newest report."""
    return [*newest(), F.col("games").desc(), F.col("wins").desc()]


def resolved_frames(reports: DataFrame) -> DataFrame:
    """Every frame of every report with its season, league, map and races.

    Film, spec and map ids are local to one report (``_file``), so each frame is
    resolved against its own report's lists: a frame without a film, or a film
    without a spec, is dropped; a missing map leaves ``map_name`` NULL; a repeated id
    resolves to its first element. A film finds its spec and map in its own row, as a
    report has only a few of them; frames, the long list, then join the films. That join
    shuffles on purpose: one input file holds hundreds of thousands of frames, which one
    task would otherwise also have to resolve and sort.
    """
    p = F.col("request_params")
    frames = reports.select(
        "_file",
        "ingest_ts",
        p["season"].try_cast("int").alias("season_bnet_id"),
        p["region"].alias("region"),
        p["league"].alias("league"),
        p["tier"].alias("tier"),
        F.inline("frames"),
    ).withColumnRenamed("number", "frame_number")
    films = reports.select("_file", "specs", "maps", F.posexplode("films").alias("pos", "film"))
    spec = F.get(F.filter("specs", lambda s: s["spec_id"] == F.col("film.spec_id")), 0)
    on_map = F.get(F.filter("maps", lambda m: m["map_id"] == F.col("film.map_id")), 0)
    first = films.groupBy("_file", F.col("film.film_id").alias("film_id")).agg(
        F.min(F.struct("pos", F.col("film.map_id").alias("map_id"), on_map["name"].alias("map_name"), spec.alias("spec"))).alias("f")
    )
    film_dim = first.where("f.spec is not null").select(
        "_file",
        "film_id",
        "f.map_id",
        "f.map_name",
        race_name(F.col("f.spec.race")).alias("race"),
        race_name(F.col("f.spec.versus_race")).alias("versus_race"),
        "f.spec.frame_duration",
    )
    return frames.join(film_dim.hint("shuffle_hash"), ["_file", "film_id"], "inner")


def balance_frames(reports: DataFrame) -> DataFrame:
    """Typed win and game counts per season, region, league, tier, map, race pair and minute.

    Reports are cumulative, so per key the frame of the newest report wins; counts are never
    added across reports.
    """
    best = latest_per_key(resolved_frames(reports), FRAME_KEYS, frame_order())
    return best.select(
        "season_bnet_id", "region", "league", "tier", "map_id", "map_name", "race", "versus_race",
        "frame_duration", "frame_number", "wins", "games", "ingest_ts", "_file",
    )


# ---------------------------------------------------------------- ladder teams


def team_snapshots(raw: DataFrame) -> DataFrame:
    """One snapshot per team per UTC day, decoded, with the day's increment of games.

    The per-day deduplication keeps each map partition's newest row per team and
    day before its shuffle, so a team with a huge share of the raw rows is reduced
    to one row per day before any task sees all of it; the increment window then
    shuffles only the deduplicated rows (one per team and day).
    """
    m = F.get(F.col("members"), 0)
    rows = raw.select(
        "team_id",
        F.to_date("ingest_ts").alias("snapshot_date"),
        "ingest_ts",
        "_file",
        F.col("request_season").try_cast("int").alias("season_bnet_id"),
        "legacy_uid",
        "region",
        league_name(F.col("league_type")).alias("league"),
        F.col("tier_type").alias("tier"),
        "division_id",
        "rating",
        "wins",
        "losses",
        m["character_id"].alias("character_id"),
        m["character_name"].alias("character_name"),
        m["battle_tag"].alias("battle_tag"),
        m["pro_id"].alias("pro_id"),
        m["pro_nickname"].alias("pro_nickname"),
        race_from_uid(F.col("legacy_uid")).alias("race"),
        "last_played",
        "global_rank",
        "region_rank",
    )
    daily = latest_per_key(rows, ["team_id", "snapshot_date"], snapshot_order())
    played = F.col("wins") + F.col("losses")
    return counter_delta(daily, ["team_id"], ["snapshot_date"], played, "games_delta")


#: Output columns that break ties between rows of the same fetch and file.
_SNAPSHOT_TIE_BREAK = [
    "last_played", "wins", "losses", "rating", "league", "tier", "division_id", "global_rank",
    "region_rank", "season_bnet_id", "legacy_uid", "region", "character_id", "character_name",
    "pro_id", "pro_nickname",
]


def snapshot_order() -> list[F.Column]:
    """Newest first; two rows of one fetch and file that still differ prefer the later
    last game and then the greater values, so the kept row never depends on row order."""
    return [*newest(), *[F.col(c).desc_nulls_last() for c in _SNAPSHOT_TIE_BREAK]]


TEAM_SNAPSHOT_COLUMNS = [
    "team_id", "snapshot_date", "ingest_ts", "season_bnet_id", "legacy_uid", "region", "league", "tier",
    "division_id", "rating", "wins", "losses", "character_id", "character_name", "pro_id", "pro_nickname",
    "race", "last_played", "global_rank", "region_rank", "games_delta",
]


def dim_character(snapshots: DataFrame) -> DataFrame:
    """One row per character: latest name and pro identity, first and last day seen.

    The latest row is the one of the greatest snapshot date, the highest team id
    breaking ties; its values win even when NULL.
    """
    latest = F.max_by(
        F.struct("character_name", "pro_id", "pro_nickname", "battle_tag"),
        F.struct("snapshot_date", "team_id"),
    )
    agg = snapshots.groupBy("character_id").agg(
        F.min("region").alias("region"),
        latest.alias("latest"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.max("rating").alias("peak_rating"),
        F.sum("games_delta").alias("total_games"),
    )
    return agg.select(
        "character_id",
        "region",
        F.col("latest.character_name").alias("name"),
        F.col("latest.pro_id").alias("pro_id"),
        F.col("latest.pro_nickname").alias("pro_nickname"),
        "first_seen",
        "last_seen",
        F.col("latest.battle_tag").alias("battle_tag"),
        "peak_rating",
        "total_games",
    )


DIM_CHARACTER_COLUMNS = ["character_id", "region", "name", "pro_id", "pro_nickname", "first_seen", "last_seen"]


def character_history(snapshots: DataFrame) -> DataFrame:
    """Every name and professional identity that a character had, with the dates it held.

    ``valid_to`` is the first day of the next one, NULL for the current one. A state that
    comes back later is a new period, and days without a snapshot end none.
    """
    daily = latest_per_key(snapshots.where("character_id is not null"), ["character_id", "snapshot_date"], [F.col("team_id").desc()])
    days = Window.partitionBy("character_id").orderBy("snapshot_date")
    states = daily.select("character_id", "snapshot_date", F.struct(F.col("character_name").alias("name"), "pro_id", "pro_nickname").alias("state"))
    changes = states.withColumn("before", F.lag("state").over(days)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("character_id", F.col("snapshot_date").alias("valid_from"), F.lead("snapshot_date").over(days).alias("valid_to"), "state.*")


# ---------------------------------------------------------------- hourly and daily feeds


def activity_snapshot(activity_docs: DataFrame) -> DataFrame:
    """Hourly activity counts per season by region, league and race (values undecoded)."""
    row_type = "array<struct<dimension:string,dimension_value:string,team_count:bigint,games_played:bigint>>"

    def entries(m, dim, team):
        listed = F.transform(
            F.map_entries(m),
            lambda e: F.struct(
                F.lit(dim).alias("dimension"),
                e["key"].alias("dimension_value"),
                (e["value"] if team else F.lit(None).cast("bigint")).alias("team_count"),
                (F.lit(None).cast("bigint") if team else e["value"]).alias("games_played"),
            ),
        )
        return F.coalesce(listed, F.array().cast(row_type))

    seasons = activity_docs.select(
        "_file", F.col("ingest_ts").alias("snapshot_ts"),
        F.explode(F.from_json("payload", ACTIVITY_SCHEMA)).alias("season", "s"),
    )
    rows = seasons.select(
        "_file",
        "snapshot_ts",
        F.col("season").try_cast("int").alias("season_bnet_id"),
        F.inline(
            F.concat(
                entries(F.col("s.regionGamesPlayed"), "region", False),
                entries(F.col("s.leagueGamesPlayed"), "league", False),
                entries(F.col("s.raceGamesPlayed"), "race", False),
                entries(F.col("s.raceTeamCount"), "race_teams", True),
            )
        ),
    )
    best = latest_per_bucket(
        rows, ["season_bnet_id", "dimension", "dimension_value"], "snapshot_ts", "hour", [F.col("_file").desc()]
    )
    return best.select(
        "snapshot_ts", "season_bnet_id", "dimension", "dimension_value", "team_count", "games_played", "_file"
    )


def tier_thresholds(threshold_docs: DataFrame) -> DataFrame:
    """Hourly rating bounds per season, region, league and tier."""
    docs = threshold_docs.select(
        "_file",
        F.col("ingest_ts").alias("snapshot_ts"),
        F.col("request_params")["season"].try_cast("int").alias("season_bnet_id"),
        F.explode(F.from_json("payload", THRESHOLDS_SCHEMA)).alias("region", "leagues"),
    )
    leagues = docs.select("*", F.explode("leagues").alias("league_code", "tiers")).drop("leagues")
    tiers = leagues.select("*", F.explode("tiers").alias("tier_code", "bounds")).drop("tiers")
    rows = tiers.select(
        "_file",
        "snapshot_ts",
        "season_bnet_id",
        "region",
        "league_code",
        "tier_code",
        league_name(F.col("league_code").try_cast("int")).alias("league"),
        F.col("tier_code").try_cast("int").alias("tier"),
        F.get(F.col("bounds"), 0).alias("mmr_min"),
        F.get(F.col("bounds"), 1).alias("mmr_max"),
    )
    best = latest_per_bucket(
        rows, ["season_bnet_id", "region", "league_code", "tier_code"], "snapshot_ts", "hour", [F.col("_file").desc()]
    )
    return best.drop("_file")


def player_base(player_base_docs: DataFrame) -> DataFrame:
    """Daily player-base counts per season."""
    e = _elements(player_base_docs, PLAYER_BASE_SCHEMA)
    rows = e.select(
        F.to_date("ingest_ts").alias("snapshot_date"),
        F.col("e.season").alias("season_bnet_id"),
        F.col("e.playerBase").alias("player_base"),
        F.col("e.playerCount").alias("player_count"),
        F.col("e.lowActivityPlayerCount").alias("low_activity_cnt"),
        F.col("e.mediumActivityPlayerCount").alias("medium_activity_cnt"),
        F.col("e.highActivityPlayerCount").alias("high_activity_cnt"),
        "ingest_ts",
        "_file",
        "pos",
    )
    best = latest_per_key(rows, ["snapshot_date", "season_bnet_id"], [*newest(), F.col("pos").desc()])
    return best.drop("ingest_ts", "_file", "pos")


def league_composition(league_docs: DataFrame) -> DataFrame:
    """Official league composition per day: tier bounds, divisions and players.

    Region stays lower-case and league numeric, as the official feed sends them. A
    missing member count adds 0; a missing division list gives NULL counts.
    """
    p = F.col("request_params")
    docs = league_docs.select(
        "_file",
        "ingest_ts",
        F.to_date("ingest_ts").alias("snapshot_date"),
        p["region"].alias("region"),
        p["seasonId"].try_cast("int").alias("season_id"),
        p["leagueId"].try_cast("int").alias("league_id"),
        F.posexplode(F.from_json("payload", LEAGUE_SCHEMA)["tier"]).alias("pos", "t"),
    )
    div = F.col("t.division")
    rows = docs.select(
        "snapshot_date",
        "region",
        "season_id",
        "league_id",
        F.col("t.id").alias("tier"),
        F.col("t.min_rating").alias("mmr_min"),
        F.col("t.max_rating").alias("mmr_max"),
        F.when(div.isNotNull(), F.size(div)).alias("division_count"),
        F.aggregate(div, F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(d["member_count"], F.lit(0))).alias(
            "player_count"
        ),
        "ingest_ts",
        "_file",
        "pos",
    )
    keys = ["snapshot_date", "region", "season_id", "league_id", "tier"]
    best = latest_per_key(rows, keys, [*newest(), F.col("pos").desc()])
    return best.drop("ingest_ts", "_file", "pos")


# ---------------------------------------------------------------- professional results


def period_number(uri: str) -> F.Column:
    """The rating period that a period's URI ends in; NULL without a number."""
    return F.regexp_extract(uri, r"(\d+)/?$", 1).try_cast("int")


def pro_matches(raw: DataFrame) -> DataFrame:
    """Latest version of each series, one row per side, Terran, Protoss and Zerg only.

    A draw is a non-win for both sides; a NULL score gives a NULL ``is_win``.
    """
    latest = latest_per_key(raw, ["match_id"], [*newest(), F.col("sca").desc()])
    sides = mirror_sides(
        latest.withColumn("rca", F.upper("rca")).withColumn("rcb", F.upper("rcb")),
        ["match_id", "match_date", "period", "offline", "ingest_ts", "_file"],
        [
            ("pla_id", "plb_id", "player_id", "opponent_id"),
            ("rca", "rcb", "race", "versus_race"),
            ("sca", "scb", "score", "opponent_score"),
        ],
    )
    known = ["T", "P", "Z"]
    return sides.where(F.col("race").isin(*known) & F.col("versus_race").isin(*known)).select(
        "match_id",
        "player_id",
        "match_date",
        F.col("period").alias("period_uri"),
        "opponent_id",
        "race",
        "versus_race",
        "score",
        "opponent_score",
        "offline",
        period_number("period").alias("period_id"),
        (F.col("score") > F.col("opponent_score")).alias("is_win"),
    )


def pro_ratings(raw: DataFrame) -> DataFrame:
    """One rating row per rating period and player; race upper-cased, tag kept as is."""
    rows = raw.select(
        F.col("request_period").try_cast("int").alias("period_id"),
        "player_id",
        "player_tag",
        F.upper("race").alias("race"),
        "rating",
        "rating_vt",
        "rating_vz",
        "rating_vp",
        "decay",
        "ingest_ts",
        "_file",
    )
    # pages can list a player twice with one rating; the other columns then decide
    rest = [F.col(c).desc() for c in ("rating", "rating_vt", "rating_vz", "rating_vp", "decay", "player_tag", "race")]
    best = latest_per_key(rows, ["period_id", "player_id"], [*newest(), *rest])
    return best.drop("ingest_ts", "_file")


def dim_pro_player(characters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Link ladder pro identities to rated players by nickname, ignoring case.

    Ratings are first reduced to one row per lower-cased tag (greatest period, then
    greatest player id), so the name join cannot fan out over rating periods.
    """
    pros = (
        characters.where(F.col("pro_id").isNotNull())
        .groupBy("pro_id", F.col("pro_nickname").alias("nickname"))
        .agg(F.min("character_id").alias("sample_character_id"))
    )
    tags = ratings.groupBy(F.lower("player_tag").alias("tag")).agg(
        F.max_by("player_id", F.struct("period_id", "player_id")).alias("rated_player_id")
    )
    linked = pros.join(tags, F.lower(pros["nickname"]) == tags["tag"], "left")
    return linked.select("pro_id", "nickname", "sample_character_id", "rated_player_id")


# ---------------------------------------------------------------- match histories


def latest_character_matches(raw: DataFrame) -> DataFrame:
    """Per fetched player and match the latest fetch, as ``player_id``."""
    rows = raw.withColumnRenamed("requested_character_id", "player_id")
    return latest_per_key(rows, ["player_id", "match_id"], newest())


def own_side(participants="participants", player="player_id") -> F.Column:
    """First participant whose character is the player (NULL if none)."""
    return F.get(F.filter(F.col(participants), lambda p: p["character_id"] == F.col(player)), 0)


def character_match_history(raw: DataFrame) -> DataFrame:
    """One row per fetched player and match, flattened to the player's own side."""
    latest = latest_character_matches(raw)
    mine = own_side()
    return latest.select(
        "player_id",
        "match_id",
        "match_type",
        "match_date",
        "map_id",
        "duration_sec",
        F.size("participants").alias("participants_count"),
        mine["decision"].alias("my_decision"),
        mine["team"]["legacy_uid"].alias("my_uid"),
    )
