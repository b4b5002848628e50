"""Increasing integer keys for new rows, without a single-partition sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the sort key (Spark samples the key to balance the
ranges), sorted within each range and materialized once with a reliable
checkpoint, so every later read sees the same ranges in the same order even if
an executor is lost.  Each range's row count is a tiny table (one row per
partition); its prefix sum gives the range's first id, and a row's id is
``base + range offset + position in range``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_identity(
    df: DataFrame,
    order_by: Sequence[Column],
    base: Column,
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` as ``base + 1, base + 2, ...`` in ``order_by`` order.

    ``order_by`` holds sort expressions (ascending, NULLs first unless stated);
    ``base`` is a scalar column such as ``max(id).scalar()``.  Rows equal in all
    sort columns are interchangeable.  Returns ``df``'s columns plus ``id_col``.
    The session sets the number of ranges unless ``partitions`` is given.
    """
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ranged = checkpoint(ranged.sortWithinPartitions(*order_by))
    mid = F.monotonically_increasing_id()
    positioned = ranged.withColumn("_mid", mid).select(
        "*",
        F.shiftright("_mid", _POS_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    )
    # One row per non-empty range: its first id.  Bounded by the partition count.
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (base + F.col("_off") + F.col("_pos") + F.lit(1)).cast("long")
    ).drop("_mid", "_part", "_pos", "_off")
