"""Balance seen in single ladder matches, taken from the match histories of players.

A match is in the histories of both its players and may be fetched again later; it counts
once. Sides are told apart by the race in their team's uid, so only matches with exactly
two participants on such teams take part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderscope.functions.domain import matchup, race_from_uid, rate, rates_differ
from ladderscope.operators.dedup import latest_per_key
from ladderscope.operators.joins import as_of_join, day_band
from ladderscope.plans.curated import newest
from ladderscope.plans.serving import CANONICAL as CANONICAL_MATCHUPS


def match_sides(raw_matches: DataFrame) -> DataFrame:
    """Both sides of every one-versus-one match between different races, one row each.

    Columns: ``match_id``, ``match_day`` (UTC), ``uid``, ``matchup`` (own race first),
    ``decision``, ``rating`` and the opponent's ``versus_decision`` and ``versus_rating``.
    """
    matches = latest_per_key(raw_matches.where(F.col("match_type") == "_1V1"), ["match_id"], newest())
    one, two = F.get("participants", 0), F.get("participants", 1)

    def side(own: F.Column, other: F.Column) -> F.Column:
        uid = own["team"]["legacy_uid"]
        return F.struct(
            uid.alias("uid"),
            race_from_uid(uid).alias("race"),
            race_from_uid(other["team"]["legacy_uid"]).alias("versus_race"),
            own["decision"].alias("decision"),
            own["team"]["rating"].alias("rating"),
            other["decision"].alias("versus_decision"),
            other["team"]["rating"].alias("versus_rating"),
        )

    both = matches.where(F.size("participants") == 2).select(
        "match_id", F.to_date("match_date").alias("match_day"), F.inline(F.array(side(one, two), side(two, one)))
    )
    return both.where(F.col("race") != F.col("versus_race")).withColumn("matchup", matchup("race", "versus_race"))


def patch_effect_by_league(sides: DataFrame, snapshots: DataFrame, releases: DataFrame, days: int = 28) -> DataFrame:
    """Win rate of each matchup in the ``days`` before and after each patch, by region and league.

    A side plays in the region and league of its team's latest snapshot up to the match day.
    Sides are counted per team, day and matchup first, so a team with very many matches is a
    few rows a day when it meets its snapshots.
    """
    teams = snapshots.groupBy(F.col("legacy_uid").alias("uid"), F.col("snapshot_date").alias("match_day")).agg(
        F.max_by(F.struct("region", "league"), "team_id").alias("at")
    )
    won = F.coalesce(F.col("decision") == "WIN", F.lit(False))
    daily = sides.groupBy("uid", "match_day", "matchup").agg(F.count(F.lit(1)).alias("games"), F.count_if(won).alias("wins"))
    placed = as_of_join(daily, teams.select("uid", "match_day", "at.*"), ["uid"], "match_day", ["region", "league"])
    counts = placed.groupBy("region", "league", "match_day", "matchup").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))

    band = day_band(releases.select("version", "release_ts", "region"), F.to_date("release_ts"), days, day="match_day")
    keys = ["version", "release_ts", "region", "league", "matchup"]
    sums = [
        F.sum(F.when(F.col("phase") == phase, F.col(measure)).otherwise(0)).alias(f"{measure}_{phase}")
        for phase in ("pre", "post")
        for measure in ("games", "wins")
    ]
    phases = band.join(counts, ["region", "match_day"]).groupBy(*keys).agg(*sums)
    before, after = rate("wins_pre", "games_pre"), rate("wins_post", "games_post")
    return phases.where("games_pre > 0 and games_post > 0").select(
        *keys,
        "games_pre",
        before.alias("winrate_pre"),
        "games_post",
        after.alias("winrate_post"),
        (after - before).alias("winrate_delta"),
        rates_differ("wins_pre", "games_pre", "wins_post", "games_post").alias("delta_significant"),
    )


# ---------------------------------------------------------------- balance apart from skill


@dataclass
class Fit:
    """Coefficients of one group while Newton's method improves them."""

    value: tuple[float, float] = (0.0, 0.0)
    step: tuple[float, float] = (0.0, 0.0)
    fitness: float = -math.inf
    done: bool = False

    def improve(self, sums: Sequence[float], tolerance: float) -> None:
        """Go on from the sums at ``value``: a full step, or half the last one if it led down."""
        (a, b), (fitness, slope_a, slope_b, aa, ab, bb) = self.value, sums
        fitness -= (a * a + b * b) / 2
        if fitness < self.fitness - 1e-9 * abs(self.fitness):
            self.step = (self.step[0] / 2, self.step[1] / 2)
            self.value = (a - self.step[0], b - self.step[1])
            return
        slope_a, slope_b, aa, bb = slope_a - a, slope_b - b, aa + 1, bb + 1
        scale = aa * bb - ab * ab
        self.step = ((bb * slope_a - ab * slope_b) / scale, (aa * slope_b - ab * slope_a) / scale)
        self.fitness, self.value = fitness, (a + self.step[0], b + self.step[1])
        self.done = max(map(abs, self.step)) < tolerance


def fit_logistic(counts: DataFrame, group: str, groups: Sequence[str], tolerance: float = 1e-10) -> dict[str, tuple[float, float]]:
    """Per group the a and b of ``P(win) = 1 / (1 + exp(-(a + b x)))``, each with a penalty of half its square.

    ``counts`` has ``x``, ``games`` and ``wins`` per group. Every step sums the likelihood and
    its derivatives in Spark, so the driver sees six numbers per group, whatever there is to fit.
    """
    fits = {name: Fit() for name in groups}
    while open_fits := {name: fit for name, fit in fits.items() if not fit.done}:

        def coefficient(k: int) -> F.Column:
            chosen = F.lit(None).cast("double")
            for name, fit in open_fits.items():
                chosen = F.when(F.col(group) == name, F.lit(fit.value[k])).otherwise(chosen)
            return chosen

        score = coefficient(0) + coefficient(1) * F.col("x")
        rows = counts.where(F.col(group).isin(*open_fits)).withColumn("score", score).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
        # log(1 + exp(score)) without overflow
        softplus = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
        missed, spread = F.col("wins") - F.col("games") * F.col("p"), F.col("games") * F.col("p") * (1 - F.col("p"))
        measures = [F.col("wins") * F.col("score") - F.col("games") * softplus, missed, missed * F.col("x")]
        measures += [spread, spread * F.col("x"), spread * F.col("x") * F.col("x")]
        sums = {row[0]: row[1:] for row in rows.groupBy(group).agg(*map(F.sum, measures)).collect()}
        for name, fit in open_fits.items():
            if name in sums:
                fit.improve(sums[name], tolerance)
            else:
                fit.done = True
    return {name: fit.value for name, fit in fits.items()}


def rating_gap_counts(sides: DataFrame, matchups: Sequence[str] = CANONICAL_MATCHUPS) -> DataFrame:
    """Decided matches and wins of each matchup's first race by rating gap ``x``, in steps of 1/400.

    Ratings are whole numbers, so however many matches there are, gaps are a few thousand.
    """
    won, lost = F.col("decision") == "WIN", F.col("decision") == "LOSS"
    versus_won, versus_lost = F.col("versus_decision") == "WIN", F.col("versus_decision") == "LOSS"
    decided = sides.where(F.col("matchup").isin(*matchups) & ((won & versus_lost) | (lost & versus_won)))
    gap = F.col("rating").cast("bigint") - F.col("versus_rating")
    counts = decided.where(gap.isNotNull()).groupBy("matchup", gap.alias("gap")).agg(F.count(F.lit(1)).alias("games"), F.count_if(won).alias("wins"))
    return counts.select("matchup", (F.col("gap") / 400).alias("x"), "games", "wins")


def balance_at_equal_rating(counts: DataFrame, matchups: Sequence[str] = CANONICAL_MATCHUPS) -> DataFrame:
    """Each matchup's win rate as it is, and as it would be between players of equal rating."""
    fits = fit_logistic(counts, "matchup", matchups)

    def fitted(k: int) -> F.Column:
        return F.element_at(F.create_map(*[F.lit(v) for name, fit in fits.items() for v in (name, fit[k])]), F.col("matchup"))

    pooled = counts.groupBy("matchup").agg(F.sum("games").alias("matches"), F.sum("wins").alias("wins"))
    return pooled.select(
        "matchup",
        "matches",
        rate("wins", "matches").alias("winrate"),
        fitted(1).alias("rating_effect"),
        (1 / (1 + F.exp(-fitted(0)))).alias("even_winrate"),
    )
