"""Stock valued at production cost, first in, first out: cost of sales, write-offs and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import ledger as LG
from stockledger.operators.matching import take_in_turn
from stockledger.plans.accepted_sql import with_accepted
from stockledger.plans.context import Tables
from stockledger.sources.tables import RECEIPT, WRITE_OFF

MONEY = "decimal(20,2)"


def _dated_lines(t: Tables) -> DataFrame:
    return t.parent("invoice_lines").join(t.parent("invoices").select("sale_id", "sale_date"), "sale_id", "left")


def issue_costs(t: Tables) -> DataFrame:
    """What each write-off and sale took from which receipt, with its cost and the time of the issue (``at``)."""
    batches = t.parent("production_batches").select("batch_id", "product_id", "production_cost", "quantity_produced")
    receipt = F.struct(F.col("movement_id").alias("receipt_id"), "batch_id", "production_cost", "quantity_produced")
    issue = lambda source, source_id, at: F.struct(
        F.lit(source).alias("source"), F.col(source_id).alias("source_id"), F.col(at).alias("at")
    )
    moves = (
        t.warehouse_movements.accepted.filter(F.col("movement_type").isin(RECEIPT, WRITE_OFF))
        .join(batches, "batch_id")
        .select(
            "product_id",
            F.lit("movement").alias("source"),
            F.col("movement_id").alias("source_id"),
            F.col("movement_date").alias("at"),
            F.col("quantity").alias("amount"),
            F.when(F.col("movement_type") == RECEIPT, receipt).alias("supply"),
            F.when(F.col("movement_type") == WRITE_OFF, issue("movement", "movement_id", "movement_date")).alias("demand"),
        )
    )
    sales = _dated_lines(t).select(
        "product_id",
        F.lit("sale").alias("source"),
        F.col("sale_item_id").alias("source_id"),
        F.col("sale_date").alias("at"),
        F.col("quantity").alias("amount"),
        F.lit(None).cast(moves.schema["supply"].dataType).alias("supply"),
        issue("sale", "sale_item_id", "sale_date").alias("demand"),
    )
    flows = moves.unionByName(sales).filter("amount > 0").withColumn("brings", F.col("supply").isNotNull())
    order = [F.col("at").asc_nulls_first(), F.col("source"), F.col("source_id")]
    running = LG.running_sum(flows, ["product_id", "brings"], order, "amount", LG.event_bucket("at", "source", "source_id"), "upto")
    unit_cost_known = F.col("supply.quantity_produced") > 0
    cost = F.col("quantity") * F.col("supply.production_cost") / F.col("supply.quantity_produced")
    return (
        take_in_turn(running, "product_id")
        .withColumn("quantity", F.col("taken").cast(LG.QTY))
        .select(
            "demand.source",
            "demand.source_id",
            "product_id",
            "supply.receipt_id",
            "supply.batch_id",
            "quantity",
            F.when(unit_cost_known, F.round(cost, 2)).cast(MONEY).alias("cost"),
            "demand.at",
        )
    )


def fifo_issue_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Everything sold or written off, valued at the production cost of the earliest units not yet taken.

    One row per issue and receipt that it takes from; units that no receipt
    covers form one row per issue without receipt and cost.
    """
    return issue_costs(Tables(spark, folder)).drop("at")


def monthly_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost of sales, gross margin and cost of write-offs per product and month, undated ones under NULL."""
    t = Tables(spark, folder)
    costs = issue_costs(t)
    of_sale = F.col("source") == "sale"
    none = F.lit(None)
    entries = costs.select(
        "product_id",
        F.trunc("at", "month").alias("month"),
        none.cast(MONEY).alias("revenue"),
        F.when(of_sale, F.col("cost")).alias("sales_cost"),
        F.when(of_sale & F.col("cost").isNull(), F.col("quantity")).alias("uncosted"),
        F.when(~of_sale, F.col("cost")).alias("write_off"),
    ).unionByName(
        _dated_lines(t).select(
            "product_id",
            F.trunc("sale_date", "month").alias("month"),
            F.col("total_price").cast(MONEY).alias("revenue"),
            none.cast(MONEY).alias("sales_cost"),
            none.cast(LG.QTY).alias("uncosted"),
            none.cast(MONEY).alias("write_off"),
        )
    )
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return (
        entries.groupBy("product_id", "month")
        .agg(
            total("revenue", MONEY).alias("revenue"),
            total("sales_cost", MONEY).alias("cost_of_sales"),
            total("uncosted", LG.SUM_QTY).alias("uncosted_quantity"),
            total("write_off", MONEY).alias("write_off_cost"),
        )
        .select(
            "product_id",
            "month",
            "revenue",
            "cost_of_sales",
            (F.col("revenue") - F.col("cost_of_sales")).cast(MONEY).alias("gross_margin"),
            "uncosted_quantity",
            "write_off_cost",
        )
    )


# Reference SQL (DuckDB): running totals matched by a range join, costs in whole cents.

_ISSUE_COSTS = {
    "receipts": """
SELECT b.product_id, m.movement_id AS receipt_id, m.batch_id, m.quantity, b.production_cost, b.quantity_produced,
       sum(m.quantity) OVER (PARTITION BY b.product_id ORDER BY m.movement_date NULLS FIRST, m.movement_id ROWS UNBOUNDED PRECEDING) AS upto
FROM acc_warehouse_movements m JOIN acc_production_batches b ON m.batch_id = b.batch_id
WHERE m.movement_type = 'Поступление' AND m.quantity > 0
""",
    "issues": """
SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY event_time NULLS FIRST, source, source_id ROWS UNBOUNDED PRECEDING) AS upto
FROM (SELECT b.product_id, 'movement' AS source, m.movement_id AS source_id, m.movement_date AS event_time, m.quantity
      FROM acc_warehouse_movements m JOIN acc_production_batches b ON m.batch_id = b.batch_id
      WHERE m.movement_type = 'Списание' AND m.quantity > 0
      UNION ALL
      SELECT l.product_id, 'sale', l.sale_item_id, i.sale_date, l.quantity
      FROM acc_invoice_lines l LEFT JOIN acc_invoices i ON l.sale_id = i.sale_id WHERE l.quantity > 0) x
""",
    "covered": """
SELECT i.source, i.source_id, i.product_id, i.event_time, r.receipt_id, r.batch_id, r.production_cost, r.quantity_produced,
       least(i.upto, r.upto) - greatest(i.upto - i.quantity, r.upto - r.quantity) AS quantity
FROM issues i JOIN receipts r
  ON i.product_id = r.product_id AND i.upto - i.quantity < r.upto AND r.upto - r.quantity < i.upto
""",
    "costed": """
SELECT source, source_id, product_id, receipt_id, batch_id, CAST(quantity AS DECIMAL(10,3)) AS quantity, event_time,
       CASE WHEN quantity_produced > 0 THEN CAST(
         (2 * CAST(quantity * 1000 AS HUGEINT) * CAST(abs(production_cost) * 100 AS HUGEINT) + CAST(quantity_produced * 1000 AS HUGEINT))
         // (2 * CAST(quantity_produced * 1000 AS HUGEINT)) * sign(production_cost) AS DECIMAL(22,0)) * 0.01 END AS cost
FROM covered
UNION ALL
SELECT i.source, i.source_id, i.product_id, NULL, NULL,
       CAST(least(i.quantity, i.upto - coalesce(r.brought, 0)) AS DECIMAL(10,3)), i.event_time, NULL
FROM issues i LEFT JOIN (SELECT product_id, max(upto) AS brought FROM receipts GROUP BY 1) r ON i.product_id = r.product_id
WHERE i.upto > coalesce(r.brought, 0)
""",
}

FIFO_ISSUE_COSTS_SQL = with_accepted("warehouse_movements", "invoice_lines", extra=_ISSUE_COSTS) + """
SELECT source, source_id, product_id, receipt_id, batch_id, quantity, CAST(cost AS DECIMAL(20,2)) AS cost FROM costed
"""

MONTHLY_GROSS_MARGIN_SQL = with_accepted("warehouse_movements", "invoice_lines", extra=_ISSUE_COSTS) + """
SELECT product_id, CAST(date_trunc('month', event_time) AS DATE) AS month, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(sales) AS DECIMAL(20,2)) AS cost_of_sales, CAST(sum(revenue) - sum(sales) AS DECIMAL(20,2)) AS gross_margin,
       CAST(sum(uncosted) AS DECIMAL(20,3)) AS uncosted_quantity, CAST(sum(lost) AS DECIMAL(20,2)) AS write_off_cost
FROM (
  SELECT l.product_id, i.sale_date AS event_time, coalesce(l.total_price, 0) AS revenue, 0.00 AS sales, 0.000 AS uncosted, 0.00 AS lost
  FROM acc_invoice_lines l LEFT JOIN acc_invoices i ON l.sale_id = i.sale_id
  UNION ALL
  SELECT product_id, event_time, 0, CASE WHEN source = 'sale' THEN coalesce(cost, 0) ELSE 0 END,
         CASE WHEN source = 'sale' AND cost IS NULL THEN quantity ELSE 0 END,
         CASE WHEN source = 'movement' THEN coalesce(cost, 0) ELSE 0 END
  FROM costed) x
GROUP BY 1, 2
"""
