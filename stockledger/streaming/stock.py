"""Stock balances kept current while movements and invoice lines stream in.

Movements and invoice lines arrive as appended files; stock rows, batches and
invoices are static.  Each row is validated as it arrives (row rules, and its
batch, invoice and batch references through stream-static joins), the
product of a movement is resolved from its batch on arrival, and each ledger
key runs through the version log of :mod:`stockledger.streaming.versions`
so replayed copies count once and clashing keys are retracted.  Movements
without an id are new rows and each counts as it comes.

Every micro-batch sums its signed deltas per product (a small aggregate) and
writes a new stock snapshot from the previous one, so per-batch work is the
size of the batch plus the stock table and the logged keys in the batch's range.
Late rows need no watermark: a delta counts whatever its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockledger.functions import rules as R
from stockledger.operators.ledger import QTY, sign_movement
from stockledger.operators.validate import row_rules
from stockledger.plans.context import Tables
from stockledger.sources.tables import SPECS
from stockledger.streaming.common import new_job_dir, read_stream, source_path
from stockledger.streaming.snapshots import latest_snapshot, write_snapshot
from stockledger.streaming.versions import HASH, RULES, SIGN, VALID, content_hash, log_versions

BALANCE = "decimal(20,3)"
KEYS = ["_ledger", "_id"]


def _outcome(df: DataFrame, checks) -> DataFrame:
    flagged = df.withColumn(RULES, R.flagged(checks))
    return flagged.withColumn(VALID, F.size(RULES) == 0)


def movement_changes(movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Validated movements as ``_ledger, _id, product_id, delta_milli`` plus outcome and hash."""
    spec = SPECS["warehouse_movements"]
    cols = spec.column_names
    known = batches.select("batch_id", F.col("product_id").alias("_product"), F.lit(True).alias("_hit"))
    df = movements.select(*cols).join(known, "batch_id", "left")
    checks = row_rules(spec) + [("foreign_key", F.col("batch_id").isNotNull() & F.col("_hit").isNull())]
    delta = sign_movement(F.col("movement_type"), F.col("quantity"))
    return _outcome(df, checks).select(
        F.lit("movement").alias("_ledger"),
        F.col("movement_id").alias("_id"),
        F.col("_product").alias("product_id"),
        (delta * 1000).cast("long").alias("delta_milli"),
        content_hash(cols).alias(HASH),
        VALID,
    )


def line_changes(lines: DataFrame, invoices: DataFrame, batches: DataFrame) -> DataFrame:
    """Validated invoice lines as ``_ledger, _id, product_id, delta_milli`` plus outcome and hash."""
    spec = SPECS["invoice_lines"]
    cols = spec.column_names
    sales = invoices.select("sale_id", F.lit(True).alias("_sale_hit"))
    known = batches.select("batch_id", F.lit(True).alias("_batch_hit"))
    df = lines.select(*cols).join(sales, "sale_id", "left").join(known, "batch_id", "left")
    checks = row_rules(spec) + [
        (
            "foreign_key",
            (F.col("sale_id").isNotNull() & F.col("_sale_hit").isNull())
            | (F.col("batch_id").isNotNull() & F.col("_batch_hit").isNull()),
        )
    ]
    return _outcome(df, checks).select(
        F.lit("sale").alias("_ledger"),
        F.col("sale_item_id").alias("_id"),
        "product_id",
        (-F.col("quantity") * 1000).cast("long").alias("delta_milli"),
        content_hash(cols).alias(HASH),
        VALID,
    )


def ledger_events(movements: DataFrame, lines: DataFrame, batches: DataFrame, invoices: DataFrame) -> DataFrame:
    """Validated changes from both ledgers."""
    return movement_changes(movements, batches).unionByName(line_changes(lines, invoices, batches))


def post_batch(opening: DataFrame, snapshots: str):
    """The ``foreachBatch`` function: post one micro-batch's deltas to a new snapshot."""

    def post(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        effect = ["product_id", "delta_milli"]
        keyed = log_versions(changes, f"{snapshots}-keys", batch_id, KEYS, effect)
        # Only new movements are valid without an id.
        new_rows = changes.filter(F.col("_id").isNull() & F.col(VALID)).select(*effect, F.lit(1).alias(SIGN))
        per_product = (
            keyed.filter(F.col(SIGN) != 0)
            .select(*effect, SIGN)
            .unionByName(new_rows)
            .groupBy("product_id")
            .agg(
                F.sum(F.col("delta_milli") * F.col(SIGN)).alias("_change"),
                F.bool_or(F.col("delta_milli") != 0).alias("_touched"),
            )
        )
        previous = latest_snapshot(spark, snapshots, before=batch_id)
        base = opening if previous is None else previous
        posted = base.join(per_product, "product_id", "left").select(
            "warehouse_id",
            "product_id",
            (F.col("quantity") + F.coalesce(F.col("_change"), F.lit(0)).cast(BALANCE) / 1000)
            .cast(BALANCE)
            .alias("quantity"),
            F.when(F.col("_touched"), F.localtimestamp()).otherwise(F.col("last_updated")).alias("last_updated"),
        )
        write_snapshot(posted, snapshots, batch_id)

    return post


def opening_balances(stock_rows: DataFrame) -> DataFrame:
    return stock_rows.select(
        "warehouse_id", "product_id", F.col("quantity").cast(BALANCE).alias("quantity"), "last_updated"
    )


def start_stock_stream(
    spark: SparkSession,
    movements: DataFrame,
    lines: DataFrame,
    stock_rows: DataFrame,
    batches: DataFrame,
    invoices: DataFrame,
    job_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; balances go to ``{job_dir}/snapshots``.

    ``stock_rows``, ``batches`` and ``invoices`` are accepted static rows.  Every
    micro-batch reads them, so they are best given as stored tables.
    """
    opening = opening_balances(stock_rows)
    events = ledger_events(movements, lines, batches, invoices)
    writer = events.writeStream.foreachBatch(post_batch(opening, f"{job_dir}/snapshots")).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_balances(spark: SparkSession, job_dir: str, stock_rows: DataFrame) -> DataFrame:
    """Current balances: the newest finished snapshot, or the opening rows."""
    snap = latest_snapshot(spark, f"{job_dir}/snapshots")
    base = opening_balances(stock_rows) if snap is None else snap
    return base.select(
        "warehouse_id", "product_id", F.col("quantity").cast(QTY).alias("quantity"), "last_updated"
    )


def stream_stock_on_hand(spark: SparkSession, folder: str, job_dir: str | None = None) -> DataFrame:
    """Run the stock stream over the folder's ledgers until caught up; return the balances."""
    t = Tables(spark, folder)
    job_dir = job_dir or new_job_dir(spark, "stream_stock_on_hand")
    paths = [source_path(spark, folder, "warehouse_movements"), source_path(spark, folder, "invoice_lines")]
    movements = read_stream(spark, paths[0], "warehouse_movements")
    lines = read_stream(spark, paths[1], "invoice_lines")
    stock = t.parent("stock_rows")
    q = start_stock_stream(
        spark, movements, lines, stock, t.parent("production_batches"), t.parent("invoices"), job_dir
    )
    q.awaitTermination()
    return read_balances(spark, job_dir, stock)
