"""Upsert of a change feed into one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.validate import COPIES


def latest_versions(
    versions: DataFrame,
    key: str,
    version_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """One current row per ``key``: the latest ``version_col`` wins (NULL earliest).

    ``versions`` holds distinct rows with a ``_copies`` count.  Differing rows
    tied on the latest version are resolved by ``tie_breakers`` ascending with
    NULLs last, then by the remaining columns, so the choice is repeatable.

    Both steps are aggregates on ``key`` (partial, then final), so a key with
    many versions never lands whole in one task: the latest version per key is
    found first, the candidates are joined back, and a ``min`` over a struct
    ordered like the tie-break rule picks the row.
    """
    cols = [c for c in versions.columns if c != COPIES]
    latest = versions.groupBy(key).agg(F.max(version_col).alias("_latest"))
    candidates = versions.join(latest, key).filter(
        F.col(version_col).eqNullSafe(F.col("_latest"))
    )
    rest = [c for c in cols if c != key and c not in tie_breakers]
    order = []
    for c in tie_breakers:
        order += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    picked = candidates.groupBy(key).agg(
        F.min(F.struct(*order, *[F.col(c) for c in rest], F.col(COPIES))).alias("_pick")
    )
    out = picked.select(
        key,
        *[F.col(f"_pick._v_{c}").alias(c) for c in tie_breakers],
        *[F.col(f"_pick.{c}").alias(c) for c in rest],
        F.col(f"_pick.{COPIES}").alias(COPIES),
    )
    return out.select(*cols, COPIES)


def upsert_current(current: DataFrame, feed: DataFrame, key: str, version_col: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Merge a change feed into a table of current rows; the latest version wins.

    Both inputs have the same columns.  The result has one row per key found in
    either; merging the same feed again changes nothing, because exact copies
    merge and the winner is chosen by the same order.
    """
    cols = current.columns
    both = current.select(*cols).unionByName(feed.select(*cols))
    distinct = both.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    return latest_versions(distinct, key, version_col, tie_breakers).select(*cols)
