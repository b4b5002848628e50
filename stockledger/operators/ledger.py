"""The stock ledger: signed deltas from movements and sales, posted to stock rows.

Posting follows the two insert triggers of the store:

* a receipt adds its quantity and a write-off subtracts it; an adjustment has
  no branch and changes nothing;
* every invoice line subtracts its quantity from its own product, whatever the
  invoice's status and whatever batch the line names;
* a delta updates *every* stock row of its product and never creates one, so
  deltas of a product without a stock row are lost;
* ``last_updated`` is stamped when some delta really changed the row (a
  non-zero quantity), even if several net to zero;
* a final balance outside decimal(10,3) fails the job (ANSI cast).

All posting is one partial-then-final aggregate per product and a join from
the stock rows, so a hot product is absorbed by map-side partial sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.sources.tables import ADJUSTMENT, RECEIPT, WRITE_OFF

QTY = "decimal(10,3)"
SUM_QTY = "decimal(20,3)"


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp without time zone, independent of the session zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def resolve_product(movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Each movement with the product of its batch (accepted batches only)."""
    return movements.join(batches.select("batch_id", "product_id"), "batch_id")


def sign_movement(movement_type: Column, quantity: Column) -> Column:
    """Receipts add, write-offs subtract, anything else is 0."""
    return (
        F.when(movement_type == RECEIPT, quantity)
        .when(movement_type == WRITE_OFF, -quantity)
        .otherwise(F.lit(0))
        .cast(QTY)
    )


def movement_deltas(movements: DataFrame, batches: DataFrame) -> DataFrame:
    """``movement_id, product_id, movement_date, movement_type, delta`` per movement."""
    resolved = resolve_product(movements, batches)
    return resolved.select(
        "movement_id",
        "product_id",
        "movement_date",
        "movement_type",
        sign_movement(F.col("movement_type"), F.col("quantity")).alias("delta"),
    )


def sale_deltas(lines: DataFrame) -> DataFrame:
    """``sale_item_id, product_id, delta`` with the line quantity negated."""
    return lines.select("sale_item_id", "sale_id", "product_id", (-F.col("quantity")).cast(QTY).alias("delta"))


def ledger_deltas(movements: DataFrame, batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Both ledgers as one ``product_id, delta`` set, zero deltas dropped."""
    m = movement_deltas(movements, batches).select("product_id", "delta")
    s = sale_deltas(lines).select("product_id", "delta")
    return m.unionByName(s).filter(F.col("delta") != 0)


def apply_deltas(stock: DataFrame, deltas: DataFrame, now: Column) -> DataFrame:
    """Post ``product_id, delta`` rows to every stock row of each product.

    The result keeps the stock rows' columns: ``warehouse_id, product_id,
    quantity, last_updated``.  A balance outside decimal(10,3) raises.
    """
    per_product = deltas.groupBy("product_id").agg(
        F.sum("delta").alias("_change"),
        F.bool_or(F.col("delta") != 0).alias("_touched"),
    )
    posted = stock.join(per_product, "product_id", "left")
    return posted.select(
        "warehouse_id",
        "product_id",
        (F.col("quantity") + F.coalesce(F.col("_change"), F.lit(0))).cast(QTY).alias("quantity"),
        F.when(F.col("_touched"), now).otherwise(F.col("last_updated")).alias("last_updated"),
    )


def movement_flows(movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Per product: received, written_off and adjusted quantities (0 when none)."""
    resolved = resolve_product(movements, batches)
    return resolved.groupBy("product_id").agg(
        *[
            F.coalesce(
                F.sum(F.when(F.col("movement_type") == label, F.col("quantity"))), F.lit(0)
            ).cast(SUM_QTY).alias(name)
            for name, label in (("received", RECEIPT), ("written_off", WRITE_OFF), ("adjusted", ADJUSTMENT))
        ]
    )


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a date or timestamp, independent of time zones."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")


def hour_number(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 of a timestamp without time zone."""
    return day_number(ts) * 24 + F.hour(ts)


_NULL_BUCKET = -(1 << 62)


def event_bucket(time: str, source: str, source_id: str) -> Column:
    """A bucket for :func:`running_sum` over events ordered by time (NULL first), source and id.

    Dated events share a bucket per day.  Undated ones, which come before all
    others, are split by ranges of their ids, movements before sales.
    """
    ids = F.shiftright(F.col(source_id), 20) + F.when(F.col(source) == "sale", F.lit(1 << 46)).otherwise(F.lit(0))
    return F.coalesce(day_number(F.col(time)), F.lit(_NULL_BUCKET) + ids)


def running_sum(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Running total of ``value`` per partition, safe for very large partitions.

    A plain window sends a whole partition (say, a hot product) to one task.
    Here rows are windowed within ``(partition, bucket)`` only, ``bucket``
    being a coarse integer function of the sort key that preserves its order
    (NULL sorts first).  The bucket totals, computed on the same partitioning,
    form a small table whose own running sum gives each bucket's carry-in,
    joined back on ``(partition, bucket)``: one large shuffle in all.
    """
    keyed = df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(_NULL_BUCKET)))
    keys = [*partition_by, "_bucket"]
    inner = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_local", F.sum(value).over(inner))
    totals = local.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carry"))
    joined = local.join(carry, keys, "inner")
    return joined.select(*df.columns, (F.col("_local") + F.col("_carry")).alias(out))


def touch_on_update(stock: DataFrame, changes: DataFrame, now: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply new quantities keyed by ``warehouse_id``; stamp only rows whose value changed.

    ``changes`` holds ``warehouse_id, quantity``.  A row whose new quantity
    equals the old one (NULLs equal) keeps its ``last_updated``.  ``keep`` names
    further columns of ``stock`` to return.
    """
    new = changes.select("warehouse_id", F.col("quantity").alias("_new"))
    joined = stock.join(new, "warehouse_id", "left")
    changed = F.col("_new").isNotNull() & ~F.col("quantity").eqNullSafe(F.col("_new"))
    return joined.select(
        "warehouse_id",
        "product_id",
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("quantity")).cast(QTY).alias("quantity"),
        F.when(changed, now).otherwise(F.col("last_updated")).alias("last_updated"),
        *keep,
    )
