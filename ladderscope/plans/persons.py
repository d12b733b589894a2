"""Which ladder characters belong to one person."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_ties(snapshots: DataFrame, matches: DataFrame) -> DataFrame:
    """Each ``character_id`` with every ``account`` it ever used: a battle tag or professional id.

    A character without any has one row with a NULL account.
    """
    ladder = snapshots.select(F.inline("members")).select("character_id", "battle_tag", "pro_id")
    members = F.flatten(F.transform("participants", lambda p: p["team"]["members"]))
    # a participant without a team would make the flat list NULL
    known = F.filter("participants", lambda p: p["team"]["members"].isNotNull())
    met = matches.select(known.alias("participants")).select(F.inline(members)).select("character_id", "battle_tag")
    seen = ladder.unionByName(met, allowMissingColumns=True).where("character_id is not null").distinct()
    tag = F.when(F.col("battle_tag").rlike(r"\S"), F.concat(F.lit("tag "), "battle_tag"))
    accounts = F.array(tag, F.concat(F.lit("pro "), F.col("pro_id").cast("string")))
    return seen.select("character_id", F.explode(accounts).alias("account")).distinct()


def link_persons(ties: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``character_id``, ``person_id`` (the person's smallest character) and their ``characters``.

    Every round gives a character the smallest person among all who share an account with it,
    and then that person's own person, so that long chains of accounts shrink to half. Rounds
    end when none changes. ``store`` writes a table of the given name and returns it.
    """
    shared = store(ties.where("account is not null"), "ties")
    persons = store(ties.groupBy("character_id").agg(F.col("character_id").alias("person_id")), "persons-0")
    number, changed = 0, True
    while changed:
        number += 1
        smallest = shared.join(persons, "character_id").groupBy("account").agg(F.min("person_id").alias("person_id"))
        offered = shared.join(smallest, "account").groupBy("character_id").agg(F.min("person_id").alias("offered"))
        nearer = persons.join(offered, "character_id", "left").select(
            "character_id", F.col("person_id").alias("before"), F.coalesce("offered", "person_id").alias("person_id")
        )
        nearer = store(nearer, f"nearer-{number}")
        persons_of = nearer.select(F.col("character_id").alias("person_id"), F.col("person_id").alias("next"))
        persons = store(nearer.join(persons_of, "person_id").select("character_id", "before", F.col("next").alias("person_id")), f"persons-{number}")
        changed = not persons.where("person_id != before").isEmpty()
        persons = persons.drop("before")
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("characters"))
    return persons.join(sizes, "person_id").select("character_id", "person_id", "characters")
