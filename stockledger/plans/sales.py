"""Sales and movement reports over the accepted production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.plans.accepted_sql import with_accepted
from stockledger.plans.context import Tables
from stockledger.sources.tables import MOVEMENT_TYPES


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def reconcile_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines whose stored total is not quantity × unit price (rounded half up)."""
    lines = Tables(spark, folder).invoice_lines.accepted
    expected = F.round(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(21,2)")
    return (
        lines.select("sale_item_id", "sale_id", "quantity", "unit_price", "total_price", expected.alias("expected_total"))
        .filter(F.col("total_price") != F.col("expected_total"))
        .withColumn("difference", (F.col("total_price") - F.col("expected_total")).cast("decimal(22,2)"))
    )


def reconcile_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted invoices whose stored total differs from the sum of their accepted lines."""
    t = Tables(spark, folder)
    per_invoice = t.invoice_lines.accepted.groupBy("sale_id").agg(
        F.sum("total_price").cast("decimal(20,2)").alias("line_total"),
        F.count(F.lit(1)).alias("line_count"),
    )
    joined = t.parent("invoices").select("sale_id", "total_amount").join(per_invoice, "sale_id", "left")
    return joined.filter(~F.col("total_amount").eqNullSafe(F.col("line_total"))).select(
        "sale_id",
        "total_amount",
        "line_total",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        (F.col("total_amount") - F.col("line_total")).cast("decimal(21,2)").alias("difference"),
    )


def _invoice_totals(t: Tables) -> DataFrame:
    """One row per accepted invoice with lines: its month, status, revenue and line count.

    All lines of an invoice share its month and status, so pre-aggregating per
    invoice turns "distinct invoices" into a plain count in the cube above.
    """
    lines = t.invoice_lines.accepted.groupBy("sale_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    heads = t.parent("invoices").select("sale_id", _month("sale_date").alias("month"), "status")
    return heads.join(lines, "sale_id")


def revenue_by_month_status(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and invoices by sale month and status, with all subtotals (a cube)."""
    per_invoice = _invoice_totals(Tables(spark, folder))
    return per_invoice.cube("month", "status").agg(
        (F.grouping("month") == 1).alias("is_month_total"),
        (F.grouping("status") == 1).alias("is_status_total"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
    ).select("month", "status", "is_month_total", "is_status_total", "revenue", "lines", "invoices")


def product_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and revenue per product and month, with revenue year to date."""
    t = Tables(spark, folder)
    heads = t.parent("invoices").filter(F.col("sale_date").isNotNull()).select(
        "sale_id", _month("sale_date").alias("month")
    )
    monthly = (
        t.invoice_lines.accepted.join(heads, "sale_id")
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").cast("decimal(20,3)").alias("quantity"),
            F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
        )
    )
    # At most twelve rows per (product, year): the window is small whatever the data size.
    ytd = Window.partitionBy("product_id", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast("decimal(20,2)"))


def top_products_sold(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest sold quantity (ties: smaller product id)."""
    lines = Tables(spark, folder).invoice_lines.accepted
    totals = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("decimal(20,3)").alias("quantity"),
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
    )
    # orderBy + limit plans a per-partition top-k and a merge of k rows per partition.
    top = totals.orderBy(F.col("quantity").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("quantity").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "quantity", "revenue")


def movement_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Movement counts and quantities by month and type, with month and grand totals."""
    moves = Tables(spark, folder).warehouse_movements.accepted_unnumbered.select(
        _month("movement_date").alias("month"), "movement_type", "quantity"
    )
    return moves.rollup("month", "movement_type").agg(
        (F.grouping("movement_type") == 1).alias("is_total"),
        F.count(F.lit(1)).alias("movements"),
        F.sum("quantity").cast("decimal(20,3)").alias("quantity"),
    ).select("month", "movement_type", "is_total", "movements", "quantity")


def stratified_movement_sample(
    spark: SparkSession, folder: str, seed: int = 42, fraction: float = 0.01
) -> DataFrame:
    """A repeatable Bernoulli sample of accepted movements within each type.

    Each row is kept when a seeded hash of (type, id) falls below the fraction,
    so the draw is independent per row, the same for the same seed and input,
    and does not depend on how the data is partitioned.
    """
    moves = Tables(spark, folder).warehouse_movements.accepted
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("movement_type"), F.col("movement_id")), F.lit(buckets))
    return moves.filter(F.col("movement_type").isin(list(MOVEMENT_TYPES)) & (draw < F.lit(int(fraction * buckets))))


def demand_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Forecast monthly sold quantity of every product ever sold, by a least-squares trend.

    History is the sold quantity (accepted lines of dated accepted invoices,
    all statuses) per product and month.  It ends with the month up to which
    99.9 % of the products' sales months lie, so that a few invoices dated far
    ahead do not move it; sales after it count in that month.  A straight line
    is fitted from a product's first month to the end, months without sales
    being zero, and extended ``horizon`` months ahead, never below zero.
    """
    t = Tables(spark, folder)
    heads = t.parent("invoices").filter(F.col("sale_date").isNotNull()).select("sale_id", _month("sale_date").alias("month"))
    number = (F.year("month") * 12 + F.month("month")).cast("long")
    monthly = (
        t.invoice_lines.accepted.join(heads, "sale_id")
        .groupBy("product_id", number.alias("m"))
        .agg(F.sum("quantity").cast("double").alias("q"))
    )
    end = monthly.select(F.percentile_approx("m", F.lit(0.999), F.lit(10_000))).scalar()
    month = F.least(F.col("m"), end)
    fits = monthly.groupBy("product_id").agg(
        F.sum("q").alias("sq"),
        F.sum(month * F.col("q")).alias("smq"),
        F.min(month).alias("first"),
        F.countDistinct(month).alias("active_months"),
    )
    n = (end - F.col("first") + 1).cast("double")
    fits = fits.select("*", n.alias("n"), (F.col("smq") - (F.col("first") - 1) * F.col("sq")).alias("sxq"))
    n, sx = F.col("n"), F.col("n") * (F.col("n") + 1) / 2
    sxx = n * (n + 1) * (2 * n + 1) / 6
    slope = F.when(n > 1, (n * F.col("sxq") - sx * F.col("sq")) / (n * sxx - sx * sx)).otherwise(F.lit(0.0))
    fits = fits.withColumn("slope", slope).withColumn("intercept", (F.col("sq") - F.col("slope") * sx) / n)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ahead = end + F.col("h") - 1
    return fits.select("product_id", "active_months", "slope", "intercept", "n", steps).select(
        "product_id",
        F.make_date(F.floor(ahead / 12).cast("int"), (ahead % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (n + F.col("h"))).alias("forecast_quantity"),
        F.col("slope").alias("monthly_trend"),
        "active_months",
    )


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

RECONCILE_LINE_TOTALS_SQL = with_accepted("invoice_lines") + """
SELECT sale_item_id, sale_id, quantity, unit_price, total_price, expected_total,
       CAST(total_price - expected_total AS DECIMAL(22,2)) AS difference
FROM (SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(21,2)) AS expected_total
      FROM acc_invoice_lines) x
WHERE total_price <> expected_total
"""

RECONCILE_INVOICE_TOTALS_SQL = with_accepted("invoice_lines") + """
SELECT i.sale_id, i.total_amount, CAST(l.line_total AS DECIMAL(20,2)) AS line_total,
       CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count,
       CAST(i.total_amount - l.line_total AS DECIMAL(21,2)) AS difference
FROM acc_invoices i
LEFT JOIN (SELECT sale_id, sum(total_price) AS line_total, count(*) AS line_count
           FROM acc_invoice_lines GROUP BY sale_id) l ON i.sale_id = l.sale_id
WHERE i.total_amount IS DISTINCT FROM l.line_total
"""

REVENUE_BY_MONTH_STATUS_SQL = with_accepted("invoice_lines") + """
SELECT CAST(date_trunc('month', i.sale_date) AS DATE) AS month, i.status,
       grouping(CAST(date_trunc('month', i.sale_date) AS DATE)) = 1 AS is_month_total,
       grouping(i.status) = 1 AS is_status_total,
       CAST(sum(l.total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.sale_id) AS BIGINT) AS invoices
FROM acc_invoice_lines l JOIN acc_invoices i ON l.sale_id = i.sale_id
GROUP BY CUBE (CAST(date_trunc('month', i.sale_date) AS DATE), i.status)
"""

PRODUCT_MONTHLY_REVENUE_SQL = with_accepted("invoice_lines") + """
SELECT product_id, month, quantity, revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_id, year(month) ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_revenue
FROM (SELECT l.product_id, CAST(date_trunc('month', i.sale_date) AS DATE) AS month,
             CAST(sum(l.quantity) AS DECIMAL(20,3)) AS quantity,
             CAST(sum(l.total_price) AS DECIMAL(20,2)) AS revenue
      FROM acc_invoice_lines l JOIN acc_invoices i ON l.sale_id = i.sale_id
      WHERE i.sale_date IS NOT NULL GROUP BY 1, 2) m
"""

TOP_PRODUCTS_SOLD_SQL = with_accepted("invoice_lines") + """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank,
       product_id, quantity, revenue
FROM (SELECT product_id, CAST(sum(quantity) AS DECIMAL(20,3)) AS quantity,
             CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
      FROM acc_invoice_lines GROUP BY product_id) t
ORDER BY quantity DESC, product_id LIMIT 10
"""

MOVEMENT_MONTHLY_ROLLUP_SQL = with_accepted("warehouse_movements") + """
SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month, movement_type,
       grouping(movement_type) = 1 AS is_total,
       CAST(count(*) AS BIGINT) AS movements,
       CAST(sum(quantity) AS DECIMAL(20,3)) AS quantity
FROM acc_warehouse_movements
GROUP BY ROLLUP (CAST(date_trunc('month', movement_date) AS DATE), movement_type)
"""
