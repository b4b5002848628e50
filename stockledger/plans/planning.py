"""Monthly accounts and planning: stock ledger by month, intake times, recalls, producible quantities, stocktakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.operators import ledger as LG
from stockledger.operators.materials import allocate, producible
from stockledger.plans.accepted_sql import with_accepted
from stockledger.plans.context import Tables
from stockledger.plans.logistics import CELL_BALANCES_SQL, balances
from stockledger.plans.stock import DEFAULT_NOW, write_stock_snapshot
from stockledger.sources.tables import BATCH_STATUSES, RECEIPT, SHIPMENT_CANCELLED, WRITE_OFF


def monthly_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balance, receipts, write-offs, sales and closing balance of every stock row per month.

    Events are summed per product and month before anything is ordered, so the
    running balance passes one row a month, however busy a product is.
    Undated events come first, under month NULL.
    """
    t = Tables(spark, folder)
    moves = LG.resolve_product(t.warehouse_movements.accepted_unnumbered, t.parent("production_batches"))
    moves = moves.filter(F.col("movement_type").isin(RECEIPT, WRITE_OFF)).select(
        "product_id", F.col("movement_date").alias("at"), F.col("movement_type").alias("kind"), "quantity"
    )
    sales = t.invoice_lines.accepted.join(t.parent("invoices").select("sale_id", "sale_date"), "sale_id").select(
        "product_id", F.col("sale_date").alias("at"), F.lit("sale").alias("kind"), "quantity"
    )
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0)).cast(LG.SUM_QTY)
    months = moves.union(sales).groupBy("product_id", F.trunc("at", "month").alias("month")).agg(
        total(RECEIPT).alias("received"), total(WRITE_OFF).alias("written_off"), total("sale").alias("sold")
    )
    change = F.col("received") - F.col("written_off") - F.col("sold")
    so_far = Window.partitionBy("product_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("_change", change).withColumn("_so_far", F.sum("_change").over(so_far))
    closing = F.col("quantity") + F.col("_so_far")
    return t.stock_rows.accepted.join(months, "product_id").select(
        "warehouse_id",
        "month",
        "product_id",
        (closing - F.col("_change")).cast(LG.SUM_QTY).alias("opening"),
        "received",
        "written_off",
        "sold",
        closing.cast(LG.SUM_QTY).alias("closing"),
    )


def supplier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from production to the first dated receipt of a batch, per product and month of production."""
    t = Tables(spark, folder)
    receipts = t.warehouse_movements.accepted_unnumbered.filter(F.col("movement_type") == RECEIPT)
    first = receipts.groupBy("batch_id").agg(F.min("movement_date").alias("first_receipt"))
    days = F.datediff(F.to_date("first_receipt"), F.col("production_date"))
    timed = t.parent("production_batches").join(first, "batch_id", "left").withColumn("days", days)
    return timed.groupBy("product_id", F.trunc("production_date", "month").alias("month")).agg(
        F.count("*").alias("batches"),
        F.count("days").alias("received_batches"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )


def recall_failed_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that hold units of lots that failed the quality check, and customers such lots went to.

    Balances and shipments are summed per lot and place first; a lot with a
    large share of all transactions is then a few rows.
    """
    t = Tables(spark, folder)
    failed = t.parent("lots").filter(~F.col("quality_check")).select(F.lower("batch_id").alias("batch_id"))
    cells = balances(t.product_transactions.accepted).filter("net > 0").select(
        "batch_id",
        F.lit("cell").alias("place"),
        F.col("cell_id").alias("place_id"),
        F.col("net").alias("quantity"),
        F.lit(None).cast("long").alias("shipments"),
        F.lit(None).cast("timestamp_ntz").alias("last_shipped"),
    )
    sent = t.shipments.accepted.filter(F.col("status") != SHIPMENT_CANCELLED)
    customers = sent.groupBy("batch_id", "to_customer_id").agg(
        F.count("*").alias("shipments"), F.max("shipment_date").alias("last_shipped")
    )
    customers = customers.select(
        "batch_id",
        F.lit("customer").alias("place"),
        F.col("to_customer_id").alias("place_id"),
        F.lit(None).cast("long").alias("quantity"),
        "shipments",
        "last_shipped",
    )
    return cells.union(customers).join(failed, "batch_id", "left_semi")


def producible_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product that the material stock allows, and the component that runs out first."""
    t = Tables(spark, folder)
    return producible(t.parent("recipes"), t.parent("materials"))


def allocate_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Material given to each batch in production, earliest first, and what it still lacks, to plan purchases."""
    t = Tables(spark, folder)
    in_production = t.parent("production_batches").filter(F.col("status") == BATCH_STATUSES[0])
    return allocate(in_production, t.parent("recipes"), t.parent("materials"))


def apply_stock_counts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Set balances to the latest stocktake, written as a new stock snapshot.

    Only rows whose quantity differs from the booked one are stamped with
    ``now``, so applying the same counts again changes nothing.
    """
    t = Tables(spark, folder)
    counts = spark.read.parquet(f"{folder}/stock_counts.parquet")
    counts = counts.filter("warehouse_id is not null and counted_quantity is not null and counted_at is not null")
    latest = counts.groupBy("warehouse_id").agg(
        F.max_by("counted_quantity", F.struct("counted_at", "count_id")).alias("quantity")
    )
    stock = t.stock_rows.accepted.withColumn("booked", F.col("quantity"))
    counted = LG.touch_on_update(stock, latest, LG.timestamp_literal(now or DEFAULT_NOW), keep=("booked",))
    return write_stock_snapshot(
        counted.select("warehouse_id", "product_id", "booked", "quantity", "last_updated"), f"{t.store}/stock"
    )


# Reference SQL (DuckDB) for the jobs above with their default parameters.

MONTHLY_STOCK_LEDGER_SQL = with_accepted(
    "stock_rows", "warehouse_movements", "invoice_lines",
    extra={
        "stock_events": """
SELECT b.product_id, m.movement_date AS at, m.quantity AS r, CAST(0 AS DECIMAL(10,3)) AS w, CAST(0 AS DECIMAL(10,3)) AS s
FROM acc_warehouse_movements m JOIN acc_production_batches b USING (batch_id) WHERE movement_type = 'Поступление'
UNION ALL
SELECT b.product_id, m.movement_date, CAST(0 AS DECIMAL(10,3)), m.quantity, CAST(0 AS DECIMAL(10,3))
FROM acc_warehouse_movements m JOIN acc_production_batches b USING (batch_id) WHERE movement_type = 'Списание'
UNION ALL
SELECT l.product_id, i.sale_date, CAST(0 AS DECIMAL(10,3)), CAST(0 AS DECIMAL(10,3)), l.quantity FROM acc_invoice_lines l JOIN acc_invoices i USING (sale_id)
""",
        "row_months": """
SELECT k.warehouse_id, CAST(date_trunc('month', e.at) AS DATE) AS month, k.product_id, k.quantity,
       sum(r) AS r, sum(w) AS w, sum(s) AS s
FROM acc_stock_rows k JOIN stock_events e ON k.product_id = e.product_id GROUP BY ALL
""",
    },
) + """
SELECT warehouse_id, month, product_id,
       CAST(quantity + sum(r - w - s) OVER so_far - (r - w - s) AS DECIMAL(20,3)) AS opening,
       CAST(r AS DECIMAL(20,3)) AS received, CAST(w AS DECIMAL(20,3)) AS written_off,
       CAST(s AS DECIMAL(20,3)) AS sold,
       CAST(quantity + sum(r - w - s) OVER so_far AS DECIMAL(20,3)) AS closing
FROM row_months
WINDOW so_far AS (PARTITION BY warehouse_id ORDER BY month NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""

SUPPLIER_LEAD_TIMES_SQL = with_accepted("warehouse_movements") + """
SELECT b.product_id, CAST(date_trunc('month', b.production_date) AS DATE) AS month, count(*) AS batches,
       count(r.first) AS received_batches, avg(date_diff('day', b.production_date, CAST(r.first AS DATE))) AS mean_days,
       CAST(max(date_diff('day', b.production_date, CAST(r.first AS DATE))) AS INTEGER) AS max_days
FROM acc_production_batches b
LEFT JOIN (SELECT batch_id, min(movement_date) AS first FROM acc_warehouse_movements
           WHERE movement_type = 'Поступление' GROUP BY batch_id) r ON b.batch_id = r.batch_id
GROUP BY 1, 2
"""

RECALL_FAILED_LOTS_SQL = f"""
WITH cell_nets AS ({CELL_BALANCES_SQL}),
shipped AS ({with_accepted("shipments")} SELECT * FROM acc_shipments WHERE status <> 'Cancelled'),
failed AS ({with_accepted("lots")} SELECT lower(batch_id) AS batch_id FROM acc_lots WHERE quality_check = FALSE)
SELECT batch_id, 'cell' AS place, cell_id AS place_id, net AS quantity, NULL AS shipments, NULL AS last_shipped
FROM cell_nets WHERE net > 0 AND batch_id IN (SELECT batch_id FROM failed)
UNION ALL
SELECT batch_id, 'customer', to_customer_id, NULL, count(*), max(shipment_date)
FROM shipped WHERE batch_id IN (SELECT batch_id FROM failed) GROUP BY batch_id, to_customer_id
"""

_MATERIALS = """
stock AS (
  SELECT * FROM materials WHERE material_name IS NOT NULL AND unit_of_measure IS NOT NULL
    AND length(rtrim(material_name, ' ')) <= 100 AND length(rtrim(unit_of_measure, ' ')) <= 20),
parts AS (
  SELECT * FROM recipes WHERE product_id IS NOT NULL AND component_id IS NOT NULL AND quantity IS NOT NULL
    AND unit_of_measure IS NOT NULL AND length(rtrim(unit_of_measure, ' ')) <= 20)
"""

PRODUCIBLE_QUANTITY_SQL = f"""
WITH {_MATERIALS},
needs AS (
  SELECT p.product_id, p.component_id, CAST(sum(p.quantity) * 1000 AS BIGINT) AS need,
         CAST(greatest(any_value(s.current_stock), 0) * 1000 AS BIGINT) AS held,
         bool_or(s.current_stock IS NULL OR s.unit_of_measure <> p.unit_of_measure) AS blocked
  FROM parts p LEFT JOIN stock s ON p.component_id = s.material_id GROUP BY 1, 2),
products AS (
  SELECT product_id, count(*) FILTER (need > 0 AND blocked) AS blocked,
         min({{'ratio': held / need, 'id': component_id, 'units': held * 1000 // need}}) FILTER (need > 0) AS least
  FROM needs GROUP BY 1)
SELECT product_id, CASE WHEN blocked = 0 THEN CAST(least.units / 1000 AS DECIMAL(13,3)) END AS units,
       CASE WHEN blocked = 0 THEN least.id END AS limiting_component, blocked
FROM products
"""

ALLOCATE_MATERIALS_SQL = with_accepted("production_batches") + f""",
{_MATERIALS},
needs AS (
  SELECT b.batch_id, p.component_id, b.production_date, CAST(b.quantity_produced * sum(p.quantity) AS DECIMAL(38,6)) AS needed,
         coalesce(bool_or(s.unit_of_measure <> p.unit_of_measure), false) AS unit_differs,
         greatest(coalesce(any_value(s.current_stock), 0), 0) AS held
  FROM acc_production_batches b JOIN parts p ON b.product_id = p.product_id LEFT JOIN stock s ON p.component_id = s.material_id
  WHERE b.status = 'В процессе' GROUP BY b.batch_id, p.component_id, b.production_date, b.quantity_produced),
queued AS (
  SELECT *, sum(needed) OVER (PARTITION BY component_id ORDER BY production_date, batch_id ROWS UNBOUNDED PRECEDING) - needed AS before
  FROM needs WHERE needed > 0)
SELECT batch_id, component_id, needed, CAST(greatest(least(needed, held - before), 0) AS DECIMAL(38,6)) AS taken,
       CAST(needed - greatest(least(needed, held - before), 0) AS DECIMAL(38,6)) AS missing, unit_differs
FROM queued
"""

APPLY_STOCK_COUNTS_SQL = with_accepted("stock_rows") + """
SELECT s.warehouse_id, s.product_id, s.quantity AS booked, coalesce(c.counted_quantity, s.quantity) AS quantity,
       CASE WHEN c.counted_quantity <> s.quantity THEN TIMESTAMP '2026-01-01 00:00:00' ELSE s.last_updated END AS last_updated
FROM acc_stock_rows s
LEFT JOIN (SELECT * FROM stock_counts WHERE counted_quantity IS NOT NULL AND counted_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY counted_at DESC, count_id DESC) = 1) c
  ON s.warehouse_id = c.warehouse_id
"""
