"""Linking characters to persons, against a plain union of sets. All accounts are made up here."""

from __future__ import annotations

import random

from ladderscope.plans.persons import account_ties, link_persons
from ladderscope.sources.tables import replace_table

MEMBER = "struct<character_id:bigint,character_name:string,battle_tag:string,pro_id:bigint,pro_nickname:string>"
MET = "struct<character_id:bigint,name:string,battle_tag:string,pro_nickname:string>"


def test_persons_are_what_shared_accounts_reach(spark, tmp_path):
    rng = random.Random(9)
    chain = [(k, f"t{k // 2}" if k % 2 else f"u{k // 2 + k % 2}") for k in range(100, 160)]
    chain += [(k + 1, tag) for k, tag in chain]
    seen = [*chain, *((rng.randint(1, 60), rng.choice([None, "", " \t", *(f"tag{n}" for n in range(60))])) for _ in range(70)), (None, "t0")]
    pros = [(1, None, 7), (42, "Tag3", 7), (43, "tag3", None), (99, None, None)]
    half = len(seen) // 2
    snapshots = [([(c, "x", tag, None, "n")],) for c, tag in seen[:half]] + [([(c, "x", tag, pro, "n")],) for c, tag, pro in pros] + [(None,), ([],)]
    matches = [([(([(c, "x", tag, "n")],),), (None,)],) for c, tag in seen[half:]] + [(None,)]
    ties = account_ties(
        spark.createDataFrame(snapshots, f"members array<{MEMBER}>"),
        spark.createDataFrame(matches, f"participants array<struct<team:struct<members:array<{MET}>>>>"),
    )
    found = {r.character_id: (r.person_id, r.characters) for r in link_persons(ties, lambda df, name: replace_table(df, str(tmp_path), name)).collect()}

    groups = {c: {c} for c, *_ in [*seen, *pros] if c is not None}
    accounts: dict[str, int] = {}
    for character, tag, pro in [*((c, tag, None) for c, tag in seen), *pros]:
        for account in ([f"tag {tag}"] if tag and tag.strip() else []) + ([f"pro {pro}"] if pro else []):
            if character is not None:
                merged = groups[character] | groups[accounts.setdefault(account, character)]
                groups.update(dict.fromkeys(merged, merged))
    assert found == {c: (min(group), len(group)) for c, group in groups.items()}
    assert max(size for _, size in found.values()) > 50
