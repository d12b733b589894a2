"""Opponent analysis for every analysed player at once.

A player is a character whose match history was fetched. Matches shuffle by
player (capped at the last ``n`` per player map-side before the shuffle, so a
player with a huge history never lands whole in one task), rating histories by
team uid, and the two meet in the opponent table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderscope.functions.domain import race_from_uid
from ladderscope.operators.aggregates import upper_median
from ladderscope.operators.dedup import latest_per_key
from ladderscope.operators.ranking import sort_orders, top_k_per_group
from ladderscope.plans.curated import latest_character_matches, own_side

DEFAULT_AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _display_name(name: F.Column) -> F.Column:
    cut = F.substring_index(name, "#", 1)
    return F.when(cut.isNull() | (cut == ""), F.lit("?")).otherwise(cut)


def recent_matches(raw_matches: DataFrame, n: int = 100) -> DataFrame:
    """Each player's last ``n`` one-versus-one matches, newest first (``recency`` 1)."""
    latest = latest_character_matches(raw_matches).where(F.col("match_type") == "_1V1")
    top = top_k_per_group(
        latest, ["player_id"], [F.col("match_date").desc(), F.col("match_id").desc()], n, "recency"
    )
    return top.select("player_id", "match_id", "recency", "match_date", "participants")


def opponent_pairs(recent: DataFrame) -> DataFrame:
    """Own and opposing side of each two-participant match with a known opposing race."""
    parts = F.col("participants")
    mine = own_side()
    theirs = F.get(F.filter(parts, lambda p: p["character_id"] != F.col("player_id")), 0)
    rows = recent.where(F.size(parts) == 2).select(
        "player_id", "match_id", "match_date", mine.alias("mine"), theirs.alias("theirs")
    )
    opp_uid = F.col("theirs.team.legacy_uid")
    kept = rows.where(
        F.col("mine").isNotNull()
        & F.col("theirs").isNotNull()
        & F.col("theirs.team").isNotNull()
        & F.coalesce(opp_uid.rlike(r"\.[1-4]$"), F.lit(False))
    )
    member = F.get(F.col("theirs.team.members"), 0)
    return kept.select(
        "player_id",
        "match_id",
        "match_date",
        F.col("mine.decision").alias("my_decision"),
        F.col("mine.team.legacy_uid").alias("my_uid"),
        opp_uid.alias("opp_uid"),
        race_from_uid(opp_uid).alias("opp_race"),
        F.col("theirs.team.rating").alias("opp_rating"),
        member["character_id"].alias("opp_character_id"),
        member["name"].alias("opp_name"),
        member["battle_tag"].alias("opp_battle_tag"),
        member["pro_nickname"].alias("opp_pro_nickname"),
    )


def head_to_head(pairs: DataFrame, max_opponents: int = 30) -> DataFrame:
    """Each player's record against their ``max_opponents`` most recently met opponent teams."""
    newest = F.max_by(
        F.struct("opp_race", "opp_name", "opp_battle_tag", "opp_character_id", "opp_pro_nickname", "opp_rating", "match_id"),
        F.struct("match_date", "match_id"),
    )
    per_uid = pairs.groupBy("player_id", F.col("opp_uid").alias("uid")).agg(
        F.count(F.lit(1)).alias("faced"),
        F.count_if(F.col("my_decision") == "WIN").alias("wins"),
        F.count_if(F.col("my_decision") == "LOSS").alias("losses"),
        F.max("match_date").alias("last_date"),
        newest.alias("n"),
    )
    kept = top_k_per_group(
        per_uid, ["player_id"], [F.col("last_date").desc(), F.col("n.match_id").desc()], max_opponents, "__rank"
    )
    return kept.select(
        "player_id",
        "uid",
        F.col("n.opp_race").alias("race"),
        _display_name(F.col("n.opp_name")).alias("name"),
        F.coalesce(F.col("n.opp_battle_tag"), F.lit("")).alias("btag"),
        F.col("n.opp_character_id").alias("character_id"),
        F.col("n.opp_pro_nickname").alias("pro"),
        F.col("n.opp_rating").alias("rating"),
        "faced",
        "wins",
        "losses",
        "last_date",
    )


def main_team(recent: DataFrame) -> DataFrame:
    """Each player's most used own team uid (ties to the greatest uid)."""
    uids = recent.select("player_id", own_side()["team"]["legacy_uid"].alias("uid")).where(F.col("uid").isNotNull())
    counts = uids.groupBy("player_id", "uid").agg(F.count(F.lit(1)).alias("matches"))
    best = counts.groupBy("player_id").agg(F.max(F.struct("matches", "uid")).alias("b"))
    return best.select("player_id", F.col("b.uid").alias("main_uid"), F.col("b.matches").alias("matches"))


def daily_ratings(
    histories: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30, later_points: bool = True
) -> DataFrame:
    """Last rating observation of each UTC day per team uid within the trailing ``days``.

    Without ``later_points``, observations after ``as_of`` are left out first.
    """
    latest = latest_per_key(histories, ["legacy_uid"], [F.col("ingest_ts").desc(), F.col("_file").desc()])
    since = int(as_of.timestamp()) - days * 86400
    points = latest.select(
        F.col("legacy_uid").alias("uid"), F.posexplode("timestamps").alias("pos", "t"), "ratings"
    ).where(F.col("t") >= F.lit(since))
    if not later_points:
        points = points.where(F.col("t") <= F.lit(as_of.timestamp()))
    points = points.select(
        "uid",
        F.to_date(F.timestamp_seconds("t")).alias("day"),
        "t",
        "pos",
        F.get(F.col("ratings"), F.col("pos")).alias("rating"),
    )
    last = points.groupBy("uid", "day").agg(F.max(F.struct("t", "pos", "rating")).alias("p"))
    return last.select("uid", "day", F.timestamp_seconds(F.col("p.t")).alias("ts"), F.col("p.rating").alias("rating"))


def rating_change(daily: DataFrame) -> DataFrame:
    """Per uid: daily points, last rating, and last minus first (NULL under two points)."""
    agg = daily.groupBy("uid").agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by("rating", "day").alias("last_rating"),
        F.min_by("rating", "day").alias("first_rating"),
    )
    return agg.select(
        "uid",
        "points",
        "last_rating",
        F.when(F.col("points") >= 2, F.col("last_rating") - F.col("first_rating")).alias("delta"),
    )


def rating_form(histories: DataFrame, as_of: dt.datetime, windows: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Each team's rating at ``as_of`` with its daily points and change over each window of days.

    A change needs two daily points and a rating at either end; otherwise it is NULL.
    """
    daily = daily_ratings(histories, as_of, max(windows), later_points=False)
    measures = [F.max_by("rating", "ts").alias("rating")]
    for days in windows:
        inside = F.when(F.col("ts") >= F.lit(as_of - dt.timedelta(days=days)), F.col("ts"))
        points = F.count(inside)
        measures += [
            points.alias(f"points_{days}"),
            F.when(points >= 2, F.max_by("rating", inside) - F.min_by("rating", inside)).alias(f"change_{days}"),
        ]
    return daily.groupBy("uid").agg(*measures)


def opponent_table(h2h: DataFrame, change: DataFrame, race: str | None = None) -> DataFrame:
    """Head-to-head rows with the opponent's recent rating change, current rating and rank."""
    rows = h2h if race is None else h2h.where(F.col("race") == race)
    joined = rows.join(change.select("uid", "delta", "last_rating"), "uid", "left")
    ranked = top_k_per_group(
        joined,
        ["player_id"],
        [F.col("faced").desc(), F.col("last_date").desc(), F.col("uid").asc()],
        2**31 - 1,
        "position",
    )
    return ranked.select(
        "player_id", "uid", "position", "race", "name", "btag", "character_id", "pro", "faced", "wins", "losses",
        "last_date", "delta",
        F.coalesce("last_rating", "rating").alias("mmr"),
        (F.lit(1000).cast("bigint") * F.col("wins") - F.col("losses")).alias("wl"),
    )


def opponent_sort_orders(table: DataFrame) -> DataFrame:
    """Where each opponent stands in a player's list, for every column and direction to sort by."""
    newest_first = [F.col("last_date").desc(), F.col("uid").asc()]
    return sort_orders(table, "player_id", "uid", ["name", "btag", "race"], ["faced", "wl", "mmr", "delta"], newest_first)


def player_trend(main: DataFrame, change: DataFrame, recent: DataFrame) -> DataFrame:
    """Each player's main team, display name and own rating change."""
    mine = own_side()
    own_member = F.get(
        F.filter(mine["team"]["members"], lambda m: m["character_id"] == F.col("player_id")), 0
    )
    names = recent.groupBy("player_id").agg(
        F.max_by(own_member["name"], F.struct("match_date", "match_id")).alias("own_name")
    )
    joined = main.join(names, "player_id", "left").join(
        change.select(F.col("uid").alias("main_uid"), "points", "delta"), "main_uid", "left"
    )
    return joined.select(
        "player_id",
        "main_uid",
        _display_name(F.col("own_name")).alias("name"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        "delta",
    )


def opponent_race_summary(table: DataFrame) -> DataFrame:
    """Per player and opponent race: opponents, wins, losses, upper median of rating changes.

    Each player keeps at most ``max_opponents`` rows, so the per-group list is bounded.
    """
    return table.groupBy("player_id", "race").agg(
        F.count(F.lit(1)).alias("opponents"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        upper_median(F.collect_list("delta")).alias("median_delta"),
    )


def rating_comparison(
    table: DataFrame, trend: DataFrame, daily: DataFrame, race: str | None = None, only_uid: str | None = None
) -> DataFrame:
    """Daily rating series of each player's kept opponents and of the player.

    Only series with at least two daily points are drawn. ``only_uid`` narrows a
    player's opponents to that uid when it is one of them, and is ignored otherwise.
    """
    counts = daily.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    opps = table if race is None else table.where(F.col("race") == race)
    eligible = opps.select("player_id", "uid").join(counts.where(F.col("n") >= 2).select("uid"), "uid", "inner")
    if only_uid is not None:
        has = eligible.where(F.col("uid") == only_uid).select("player_id").distinct().withColumn("__narrow", F.lit(True))
        eligible = eligible.join(has, "player_id", "left").where(
            F.col("__narrow").isNull() | (F.col("uid") == only_uid)
        ).drop("__narrow")
    selves = trend.select("player_id", F.col("main_uid").alias("uid")).join(
        counts.where(F.col("n") >= 2).select("uid"), "uid", "inner"
    )
    series = eligible.withColumn("is_self", F.lit(False)).unionByName(selves.withColumn("is_self", F.lit(True)))
    return series.join(daily, "uid", "inner").select("player_id", "uid", "is_self", "day", "ts", "rating")


def search_characters(characters: DataFrame, term: str, limit: int = 20) -> DataFrame:
    """Characters whose name or battle tag contains ``term`` (case and blanks ignored)."""
    needle = term.strip().lower()
    hits = characters.where(
        F.col("character_id").isNotNull()
        & (
            F.coalesce(F.lower("name").contains(needle), F.lit(False))
            | F.coalesce(F.lower("battle_tag").contains(needle), F.lit(False))
        )
    )
    order = [F.col("peak_rating").desc_nulls_last(), F.col("character_id").asc()]
    top = hits.orderBy(*order).limit(limit)
    ranked = top_k_per_group(top.withColumn("__all", F.lit(0)), ["__all"], order, limit, "position")
    return ranked.select("position", "character_id", "name", "battle_tag", "region", "peak_rating", "total_games")


def player_match_activity(history: DataFrame) -> DataFrame:
    """Daily one-versus-one match counts and win rate per player over the whole history."""
    rows = history.where(F.col("match_type") == "_1V1")
    d = F.col("my_decision")
    agg = rows.groupBy("player_id", F.to_date("match_date").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(d == "WIN").alias("wins"),
        F.count_if(d == "LOSS").alias("losses"),
        F.count_if(d == "TIE").alias("ties"),
    )
    return agg.withColumn(
        "winrate", F.try_divide(F.col("wins").cast("double"), (F.col("wins") + F.col("losses")).cast("double"))
    )
