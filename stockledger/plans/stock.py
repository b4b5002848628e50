"""Stock ledger jobs over the accepted production tables.

``stock_on_hand`` is the flagship: the stock table as the two insert triggers
leave it after every accepted movement and invoice line has been posted.  The
other jobs post one ledger at a time, expose the deltas, replay the per-row
balances, and report on what moves stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import ledger as LG
from stockledger.plans.accepted_sql import with_accepted
from stockledger.operators.materials import material_requirements
from stockledger.plans.context import Tables
from stockledger.streaming.snapshots import finished_batches, latest_snapshot, write_snapshot
from stockledger.sources.tables import RECEIPT, WRITE_OFF

# Posting time used when none is given, so reruns give identical stamps.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def _now(now: dt.datetime | str | None) -> F.Column:
    return LG.timestamp_literal(now or DEFAULT_NOW)


def resolve_movement_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted movement with the product of its production batch."""
    t = Tables(spark, folder)
    return LG.resolve_product(
        t.warehouse_movements.accepted, t.parent("production_batches")
    ).select("movement_id", "batch_id", "product_id")


def movement_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted movements signed by type: receipt +, write-off −, adjustment 0."""
    t = Tables(spark, folder)
    return LG.movement_deltas(t.warehouse_movements.accepted, t.parent("production_batches")).select(
        "movement_id", "product_id", "movement_date", "delta"
    )


def _post_movements(t: Tables, labels: tuple[str, ...] | None, now) -> DataFrame:
    deltas = LG.movement_deltas(t.warehouse_movements.accepted_unnumbered, t.parent("production_batches"))
    if labels is not None:
        deltas = deltas.filter(F.col("movement_type").isin(list(labels)))
    return LG.apply_deltas(t.stock_rows.accepted, deltas.select("product_id", "delta"), _now(now))


def apply_receipts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Stock rows after only the accepted receipts have been posted."""
    return _post_movements(Tables(spark, folder), (RECEIPT,), now)


def apply_write_offs(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Stock rows after only the accepted write-offs have been posted."""
    return _post_movements(Tables(spark, folder), (WRITE_OFF,), now)


def apply_movements(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Stock rows after every accepted movement (the first trigger)."""
    return _post_movements(Tables(spark, folder), None, now)


def apply_sales(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Stock rows after every accepted invoice line (the second trigger)."""
    t = Tables(spark, folder)
    deltas = LG.sale_deltas(t.invoice_lines.accepted).select("product_id", "delta")
    return LG.apply_deltas(t.stock_rows.accepted, deltas, _now(now))


def stock_on_hand(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Stock rows after both ledgers have been posted, written as a new snapshot."""
    t = Tables(spark, folder)
    return write_stock_snapshot(stock_on_hand_of(t, now), f"{t.store}/stock")


def material_requirements_report(spark: SparkSession, folder: str) -> DataFrame:
    """Material that all accepted production batches need by their recipes, against material stock."""
    batches = Tables(spark, folder).parent("production_batches")
    recipes, materials = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("recipes", "materials"))
    return material_requirements(batches, recipes, materials)


def stock_on_hand_of(t: Tables, now=None) -> DataFrame:
    deltas = LG.ledger_deltas(
        t.warehouse_movements.accepted_unnumbered, t.parent("production_batches"), t.invoice_lines.accepted
    )
    return LG.apply_deltas(t.stock_rows.accepted, deltas, _now(now))


def running_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Successive balances of each stock row, delta by delta.

    Movements are timed by their own date, lines by their invoice's sale date;
    order is time (NULL first), then movements before sales, then id.  The
    running total per product is computed in day buckets so a hot product is
    spread over many tasks, then joined to the product's stock rows.
    """
    t = Tables(spark, folder)
    moves = LG.movement_deltas(t.warehouse_movements.accepted, t.parent("production_batches")).select(
        "product_id",
        F.lit("movement").alias("source"),
        F.col("movement_id").alias("source_id"),
        F.col("movement_date").alias("event_time"),
        "delta",
    )
    invoices = t.parent("invoices").select("sale_id", "sale_date")
    sales = (
        LG.sale_deltas(t.invoice_lines.accepted)
        .join(invoices, "sale_id", "left")
        .select(
            "product_id",
            F.lit("sale").alias("source"),
            F.col("sale_item_id").alias("source_id"),
            F.col("sale_date").alias("event_time"),
            "delta",
        )
    )
    deltas = moves.unionByName(sales).filter(F.col("delta") != 0)
    order = [F.col("event_time").asc_nulls_first(), F.col("source"), F.col("source_id")]
    running = LG.running_sum(
        deltas, ["product_id"], order, "delta", LG.event_bucket("event_time", "source", "source_id"), "_cum"
    )
    stock = t.stock_rows.accepted.select("warehouse_id", "product_id", F.col("quantity").alias("_opening"))
    return running.join(stock, "product_id").select(
        "warehouse_id",
        "source",
        "source_id",
        "event_time",
        "delta",
        (F.col("_opening") + F.col("_cum")).cast(LG.SUM_QTY).alias("balance"),
    )


def _flows(t: Tables) -> DataFrame:
    moves = LG.movement_flows(t.warehouse_movements.accepted_unnumbered, t.parent("production_batches"))
    sold = t.invoice_lines.accepted.groupBy("product_id").agg(
        F.sum("quantity").cast(LG.SUM_QTY).alias("sold")
    )
    return moves.join(sold, "product_id", "full_outer").select(
        "product_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(LG.SUM_QTY).alias(c) for c in ("received", "written_off", "adjusted", "sold")],
    )


def negative_stock_rows(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Stock rows whose posted balance is below zero, with what drove them there."""
    t = Tables(spark, folder)
    flows = _flows(t)
    stock = t.stock_rows.accepted
    posted = stock.join(flows, "product_id", "left").select(
        "warehouse_id",
        "product_id",
        F.col("quantity").alias("opening"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(LG.SUM_QTY).alias(c) for c in ("received", "written_off", "sold")],
    )
    final = (F.col("opening") + F.col("received") - F.col("written_off") - F.col("sold")).cast(LG.QTY)
    return posted.withColumn("quantity", final).filter(F.col("quantity") < 0)


def product_stock_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: everything that moves its stock, and how many stock rows it has."""
    t = Tables(spark, folder)
    rows = t.stock_rows.accepted.groupBy("product_id").agg(F.count(F.lit(1)).alias("stock_rows"))
    return (
        _flows(t)
        .join(rows, "product_id", "left")
        .select(
            "product_id",
            "received",
            "written_off",
            "adjusted",
            "sold",
            (F.col("received") - F.col("written_off") - F.col("sold")).cast("decimal(21,3)").alias("net"),
            F.coalesce(F.col("stock_rows"), F.lit(0)).cast("long").alias("stock_rows"),
        )
    )


def batch_receipt_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's produced quantity against what was received, written off and sold."""
    t = Tables(spark, folder)
    moves = t.warehouse_movements.accepted_unnumbered.groupBy("batch_id").agg(
        F.sum(F.when(F.col("movement_type") == RECEIPT, F.col("quantity"))).alias("received"),
        F.sum(F.when(F.col("movement_type") == WRITE_OFF, F.col("quantity"))).alias("written_off"),
    )
    sold = (
        t.invoice_lines.accepted.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    batches = t.parent("production_batches").select("batch_id", "product_id", "quantity_produced")
    joined = batches.join(moves, "batch_id", "left").join(sold, "batch_id", "left")
    sums = [F.coalesce(F.col(c), F.lit(0)).cast(LG.SUM_QTY).alias(c) for c in ("received", "written_off", "sold")]
    out = joined.select("batch_id", "product_id", "quantity_produced", *sums)
    return out.select(
        "*",
        (F.col("quantity_produced") - F.col("received")).cast("decimal(21,3)").alias("unreceived"),
        (F.col("sold") > F.col("received") - F.col("written_off")).alias("over_sold"),
    )


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
# The posting time is DEFAULT_NOW.

_SIGNED_MOVEMENTS = """
SELECT m.movement_id, m.batch_id, b.product_id, m.movement_date, m.movement_type, m.quantity,
       CAST(CASE m.movement_type WHEN 'Поступление' THEN m.quantity
                                 WHEN 'Списание' THEN -m.quantity ELSE 0 END AS DECIMAL(10,3)) AS delta
FROM acc_warehouse_movements m JOIN acc_production_batches b ON m.batch_id = b.batch_id
"""


def _posting_sql(deltas: str) -> str:
    return with_accepted(
        "stock_rows", "warehouse_movements", "invoice_lines",
        extra={"signed_movements": _SIGNED_MOVEMENTS, "posted_deltas": deltas},
    ) + """
SELECT s.warehouse_id, s.product_id,
       CAST(s.quantity + coalesce(d.change, 0) AS DECIMAL(10,3)) AS quantity,
       CASE WHEN d.touched THEN TIMESTAMP '2026-01-01 00:00:00' ELSE s.last_updated END AS last_updated
FROM acc_stock_rows s
LEFT JOIN (SELECT product_id, sum(delta) AS change, bool_or(delta <> 0) AS touched
           FROM posted_deltas GROUP BY product_id) d ON s.product_id = d.product_id
"""


APPLY_RECEIPTS_SQL = _posting_sql(
    "SELECT product_id, delta FROM signed_movements WHERE movement_type = 'Поступление'"
)
APPLY_WRITE_OFFS_SQL = _posting_sql(
    "SELECT product_id, delta FROM signed_movements WHERE movement_type = 'Списание'"
)
APPLY_MOVEMENTS_SQL = _posting_sql("SELECT product_id, delta FROM signed_movements")
APPLY_SALES_SQL = _posting_sql(
    "SELECT product_id, CAST(-quantity AS DECIMAL(10,3)) AS delta FROM acc_invoice_lines"
)
STOCK_ON_HAND_SQL = _posting_sql(
    "SELECT product_id, delta FROM signed_movements "
    "UNION ALL SELECT product_id, CAST(-quantity AS DECIMAL(10,3)) FROM acc_invoice_lines"
)

RESOLVE_MOVEMENT_PRODUCT_SQL = with_accepted(
    "warehouse_movements", extra={"signed_movements": _SIGNED_MOVEMENTS}
) + "SELECT movement_id, batch_id, product_id FROM signed_movements"

MOVEMENT_DELTAS_SQL = with_accepted(
    "warehouse_movements", extra={"signed_movements": _SIGNED_MOVEMENTS}
) + "SELECT movement_id, product_id, movement_date, delta FROM signed_movements"

RUNNING_STOCK_SQL = with_accepted(
    "stock_rows", "warehouse_movements", "invoice_lines",
    extra={
        "signed_movements": _SIGNED_MOVEMENTS,
        "timed_deltas": """
SELECT product_id, 'movement' AS source, movement_id AS source_id, movement_date AS event_time, delta
FROM signed_movements WHERE delta <> 0
UNION ALL
SELECT l.product_id, 'sale', l.sale_item_id, i.sale_date, CAST(-l.quantity AS DECIMAL(10,3))
FROM acc_invoice_lines l LEFT JOIN acc_invoices i ON l.sale_id = i.sale_id
WHERE l.quantity <> 0
""",
    },
) + """
SELECT s.warehouse_id, d.source, d.source_id, d.event_time, d.delta,
       CAST(s.quantity + sum(d.delta) OVER (
            PARTITION BY s.warehouse_id
            ORDER BY d.event_time NULLS FIRST, d.source, d.source_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,3)) AS balance
FROM acc_stock_rows s JOIN timed_deltas d ON s.product_id = d.product_id
"""

_FLOWS = {
    "signed_movements": _SIGNED_MOVEMENTS,
    "flows": """
SELECT product_id,
       CAST(coalesce(sum(received), 0) AS DECIMAL(20,3)) AS received,
       CAST(coalesce(sum(written_off), 0) AS DECIMAL(20,3)) AS written_off,
       CAST(coalesce(sum(adjusted), 0) AS DECIMAL(20,3)) AS adjusted,
       CAST(coalesce(sum(sold), 0) AS DECIMAL(20,3)) AS sold
FROM (
  SELECT product_id,
         CASE WHEN movement_type = 'Поступление' THEN quantity END AS received,
         CASE WHEN movement_type = 'Списание' THEN quantity END AS written_off,
         CASE WHEN movement_type = 'Корректировка' THEN quantity END AS adjusted,
         NULL::DECIMAL(10,3) AS sold
  FROM signed_movements
  UNION ALL
  SELECT product_id, NULL, NULL, NULL, quantity FROM acc_invoice_lines) u
GROUP BY product_id
""",
}

NEGATIVE_STOCK_ROWS_SQL = with_accepted(
    "stock_rows", "warehouse_movements", "invoice_lines", extra=_FLOWS
) + """
SELECT * FROM (
  SELECT s.warehouse_id, s.product_id, s.quantity AS opening,
         CAST(coalesce(f.received, 0) AS DECIMAL(20,3)) AS received,
         CAST(coalesce(f.written_off, 0) AS DECIMAL(20,3)) AS written_off,
         CAST(coalesce(f.sold, 0) AS DECIMAL(20,3)) AS sold,
         CAST(s.quantity + coalesce(f.received, 0) - coalesce(f.written_off, 0)
              - coalesce(f.sold, 0) AS DECIMAL(10,3)) AS quantity
  FROM acc_stock_rows s LEFT JOIN flows f ON s.product_id = f.product_id) x
WHERE quantity < 0
"""

PRODUCT_STOCK_FLOWS_SQL = with_accepted(
    "stock_rows", "warehouse_movements", "invoice_lines", extra=_FLOWS
) + """
SELECT f.product_id, f.received, f.written_off, f.adjusted, f.sold,
       CAST(f.received - f.written_off - f.sold AS DECIMAL(21,3)) AS net,
       CAST((SELECT count(*) FROM acc_stock_rows s WHERE s.product_id = f.product_id) AS BIGINT)
         AS stock_rows
FROM flows f
"""

BATCH_RECEIPT_RECONCILIATION_SQL = with_accepted("warehouse_movements", "invoice_lines") + """
SELECT b.batch_id, b.product_id, b.quantity_produced,
       CAST(coalesce(m.received, 0) AS DECIMAL(20,3)) AS received,
       CAST(coalesce(m.written_off, 0) AS DECIMAL(20,3)) AS written_off,
       CAST(coalesce(l.sold, 0) AS DECIMAL(20,3)) AS sold,
       CAST(b.quantity_produced - coalesce(m.received, 0) AS DECIMAL(21,3)) AS unreceived,
       coalesce(l.sold, 0) > coalesce(m.received, 0) - coalesce(m.written_off, 0) AS over_sold
FROM acc_production_batches b
LEFT JOIN (SELECT batch_id,
                  sum(CASE WHEN movement_type = 'Поступление' THEN quantity END) AS received,
                  sum(CASE WHEN movement_type = 'Списание' THEN quantity END) AS written_off
           FROM acc_warehouse_movements GROUP BY batch_id) m ON b.batch_id = m.batch_id
LEFT JOIN (SELECT batch_id, sum(quantity) AS sold FROM acc_invoice_lines
           WHERE batch_id IS NOT NULL GROUP BY batch_id) l ON b.batch_id = l.batch_id
"""


def stock_turnover(spark: SparkSession, folder: str, days: int = 90, now=None) -> DataFrame:
    """Days of stock on hand per stock row, from the posted balance and recent sales.

    The sales rate is the quantity of accepted lines of dated accepted invoices
    in the ``days`` days up to and including the last sale date, divided by
    ``days``.  ``days_of_stock`` is the posted quantity over that rate, NULL
    when the product sold nothing in the window.  Slow movers show large
    values, products about to run out small ones.
    """
    t = Tables(spark, folder)
    heads = t.parent("invoices").filter(F.col("sale_date").isNotNull()).select("sale_id", "sale_date")
    last = heads.select(F.max(F.to_date("sale_date"))).scalar()
    recent = heads.filter(F.to_date("sale_date") > F.date_sub(last, days))
    sold = (
        t.invoice_lines.accepted.join(recent, "sale_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast(LG.SUM_QTY).alias("sold_in_window"))
    )
    rate = F.col("sold_in_window").cast("double") / F.lit(float(days))
    return (
        stock_on_hand_of(t, now)
        .join(sold, "product_id", "left")
        .select(
            "warehouse_id",
            "product_id",
            "quantity",
            F.coalesce(F.col("sold_in_window"), F.lit(0).cast(LG.SUM_QTY)).alias("sold_in_window"),
            rate.alias("daily_rate"),
            F.when(rate > 0, F.col("quantity").cast("double") / rate).alias("days_of_stock"),
        )
    )


def batch_expiry_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Produced, received and sold quantities of batches per expiry month.

    Over accepted batches with an expiry date.  ``sold`` counts accepted
    invoice lines that name the batch; ``unsold`` is produced minus sold, the
    quantity that may have to be written off when the month comes.
    """
    t = Tables(spark, folder)
    batches = t.parent("production_batches").filter(F.col("expiry_date").isNotNull()).select(
        "batch_id", F.trunc("expiry_date", "month").alias("expiry_month"), "quantity_produced"
    )
    received = (
        t.warehouse_movements.accepted_unnumbered.filter(F.col("movement_type") == RECEIPT)
        .groupBy("batch_id")
        .agg(F.sum("quantity").alias("_received"))
    )
    sold = (
        t.invoice_lines.accepted.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.sum("quantity").alias("_sold"))
    )
    per_batch = batches.join(received, "batch_id", "left").join(sold, "batch_id", "left")
    return per_batch.groupBy("expiry_month").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("quantity_produced").cast(LG.SUM_QTY).alias("produced"),
        F.coalesce(F.sum("_received"), F.lit(0)).cast(LG.SUM_QTY).alias("received"),
        F.coalesce(F.sum("_sold"), F.lit(0)).cast(LG.SUM_QTY).alias("sold"),
        (F.sum("quantity_produced") - F.coalesce(F.sum("_sold"), F.lit(0))).cast("decimal(21,3)").alias("unsold"),
    )


STOCK_TURNOVER_SQL = with_accepted(
    "stock_rows", "warehouse_movements", "invoice_lines",
    extra={
        "signed_movements": _SIGNED_MOVEMENTS,
        "posted_deltas": "SELECT product_id, delta FROM signed_movements "
        "UNION ALL SELECT product_id, CAST(-quantity AS DECIMAL(10,3)) FROM acc_invoice_lines",
        "posted": """
SELECT s.warehouse_id, s.product_id, CAST(s.quantity + coalesce(d.change, 0) AS DECIMAL(10,3)) AS quantity
FROM acc_stock_rows s
LEFT JOIN (SELECT product_id, sum(delta) AS change FROM posted_deltas GROUP BY product_id) d
  ON s.product_id = d.product_id
""",
        "sold": """
SELECT l.product_id, CAST(sum(l.quantity) AS DECIMAL(20,3)) AS sold_in_window
FROM acc_invoice_lines l JOIN acc_invoices i ON l.sale_id = i.sale_id
WHERE i.sale_date IS NOT NULL
  AND CAST(i.sale_date AS DATE) > (SELECT max(CAST(sale_date AS DATE)) FROM acc_invoices) - INTERVAL 90 DAY
GROUP BY l.product_id
""",
    },
) + """
SELECT p.warehouse_id, p.product_id, p.quantity,
       coalesce(s.sold_in_window, CAST(0 AS DECIMAL(20,3))) AS sold_in_window,
       CAST(s.sold_in_window AS DOUBLE) / 90 AS daily_rate,
       CASE WHEN s.sold_in_window > 0 THEN CAST(p.quantity AS DOUBLE) / (CAST(s.sold_in_window AS DOUBLE) / 90) END
         AS days_of_stock
FROM posted p LEFT JOIN sold s ON p.product_id = s.product_id
"""

BATCH_EXPIRY_EXPOSURE_SQL = with_accepted("warehouse_movements", "invoice_lines") + """
SELECT CAST(date_trunc('month', b.expiry_date) AS DATE) AS expiry_month,
       CAST(count(*) AS BIGINT) AS batches,
       CAST(sum(b.quantity_produced) AS DECIMAL(20,3)) AS produced,
       CAST(coalesce(sum(r.received), 0) AS DECIMAL(20,3)) AS received,
       CAST(coalesce(sum(s.sold), 0) AS DECIMAL(20,3)) AS sold,
       CAST(sum(b.quantity_produced) - coalesce(sum(s.sold), 0) AS DECIMAL(21,3)) AS unsold
FROM acc_production_batches b
LEFT JOIN (SELECT batch_id, sum(quantity) AS received FROM acc_warehouse_movements
           WHERE movement_type = 'Поступление' GROUP BY batch_id) r ON b.batch_id = r.batch_id
LEFT JOIN (SELECT batch_id, sum(quantity) AS sold FROM acc_invoice_lines
           WHERE batch_id IS NOT NULL GROUP BY batch_id) s ON b.batch_id = s.batch_id
WHERE b.expiry_date IS NOT NULL
GROUP BY 1
"""


def write_stock_snapshot(stock_rows: DataFrame, path: str) -> DataFrame:
    """Write a new version of the stock under ``path`` and return it as stored.

    Earlier versions stay.  A balance overflow fails the write job, which then
    leaves no finished version, so readers keep the last good one.
    """
    spark = stock_rows.sparkSession
    write_snapshot(stock_rows, path, max(finished_batches(spark, path), default=-1) + 1)
    return latest_snapshot(spark, path)
