"""Feed records that curation can't fully use, with the reasons.

A record is a row of its feed; in balance reports it is one frame. Records with a fault are
written whole, with all their ``reasons``; the feeds stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderscope.functions.domain import league_name, race_from_uid, race_name
from ladderscope.plans.curated import period_number


def _with_reasons(rows: DataFrame, faults: dict[str, Column]) -> DataFrame:
    """The rows that have a fault. A condition that is NULL is none."""
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def bad_frames(reports: DataFrame) -> DataFrame:
    """Frames whose film, spec or race can't be found in their report."""
    films = reports.select("_file", "specs", F.explode("films").alias("film"))
    specs = F.filter("specs", lambda s: s["spec_id"] == F.col("film.spec_id"))
    raceless = F.exists(specs, lambda s: race_name(s["race"]).isNull() | race_name(s["versus_race"]).isNull())
    known = films.groupBy("_file", F.col("film.film_id").alias("film_id")).agg(
        F.max(F.size(specs) > 0).alias("has_spec"), F.max(raceless).alias("raceless")
    )
    frames = reports.select("_file", "ingest_ts", "request_params", F.inline("frames"))
    found = frames.join(known.where("film_id is not null").hint("shuffle_hash"), ["_file", "film_id"], "left")
    faults = {"unknown_film": F.col("has_spec").isNull(), "unknown_spec": ~F.col("has_spec"), "unknown_race": F.col("raceless")}
    return _with_reasons(found, faults).drop("has_spec", "raceless")


def bad_records(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Per feed its records with a fault; ``raw`` gives a feed's rows by name."""
    rows_faults = {
        "team_snapshots": {
            "unknown_league": league_name("league_type").isNull(),
            "unknown_race": race_from_uid("legacy_uid").isNull(),
            "no_member": F.coalesce(F.size("members"), F.lit(0)) <= 0,
            "no_counts": F.col("wins").isNull() | F.col("losses").isNull(),
        },
        "character_matches": {"missing_side": (F.col("match_type") == "_1V1") & (F.coalesce(F.size("participants"), F.lit(0)) != 2)},
        "rating_histories": {"unequal_lengths": F.size("timestamps") != F.size("ratings")},
        "pro_matches": {"no_score": F.col("sca").isNull() | F.col("scb").isNull(), "no_period": period_number("period").isNull()},
    }
    return {"balance_reports": bad_frames(raw("balance_reports"))} | {name: _with_reasons(raw(name), faults) for name, faults in rows_faults.items()}


def fault_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """How many records of each landing file have each fault."""
    parts = [rows.select(F.lit(name).alias("table_name"), "_file", F.explode("reasons").alias("reason")) for name, rows in quarantined.items()]
    faults = parts[0]
    for part in parts[1:]:
        faults = faults.unionByName(part)
    return faults.groupBy("table_name", "_file", "reason").agg(F.count(F.lit(1)).alias("records"))
