"""Reshaping without extra scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mirror_sides(df: DataFrame, shared: Sequence[str], pairs: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Turn an A-versus-B row into one row per side in one pass.

    ``pairs`` holds ``(a_col, b_col, own_name, other_name)``; side A takes ``a_col`` as
    ``own_name`` and ``b_col`` as ``other_name``, side B the reverse.
    """
    side_a = F.struct(*[F.col(a).alias(o) for a, b, o, _ in pairs], *[F.col(b).alias(x) for a, b, _, x in pairs])
    side_b = F.struct(*[F.col(b).alias(o) for a, b, o, _ in pairs], *[F.col(a).alias(x) for a, b, _, x in pairs])
    return df.select(*shared, F.inline(F.array(side_a, side_b)))


def unpivot_present(
    df: DataFrame, ids: Sequence[str], columns: dict[str, str], label: str, value: str
) -> DataFrame:
    """Wide to long over ``columns`` (column -> label), dropping NULL values."""
    entries = F.array(*[F.struct(F.lit(lab).alias(label), F.col(c).alias(value)) for c, lab in columns.items()])
    return df.select(*ids, F.inline(entries)).where(F.col(value).isNotNull())
