"""The twelve load jobs: validate raw records and store what passes.

Each job reads the raw tables of a folder, validates them (parents first),
appends the accepted rows to a table in the job's folder on shared storage,
sets the others aside beside it with the names of the rules they break, and
returns the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.versions import upsert_current
from stockledger.operators.validate import COPIES
from stockledger.plans.context import Tables


def load_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Opening stock balances: product and quantity set, key not clashing."""
    return Tables(spark, folder).load("stock_rows")


def load_production_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Production batches: required columns, number length, status label, key."""
    return Tables(spark, folder).load("production_batches")


def load_warehouse_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements of accepted batches; rows without an id are numbered as new."""
    return Tables(spark, folder).load("warehouse_movements")


def assign_movement_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Only the accepted new movements, with the ids given to them."""
    return Tables(spark, folder).warehouse_movements.numbered_new


def load_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice headers: number length, status label, key."""
    return Tables(spark, folder).load("invoices")


def load_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines of accepted invoices and, if given, accepted batches."""
    return Tables(spark, folder).load("invoice_lines")


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category tree: row rules, unique code, parents accepted to a fixed point."""
    return Tables(spark, folder).load("categories")


def merge_article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per product from the article change feed."""
    return Tables(spark, folder).current_articles


def load_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles: pattern, warranty range, unique number, known category."""
    return Tables(spark, folder).load("articles")


def load_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Logistics batches of accepted products, with shape, quantity and status rules."""
    return Tables(spark, folder).load("lots")


def load_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse sites, including occupancy not above capacity."""
    return Tables(spark, folder).load("sites")


def load_storage_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Storage cells of accepted sites, unique code within a site."""
    return Tables(spark, folder).load("storage_cells")


def load_product_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Lot transactions of accepted lots and cells; lot GUIDs in lower case."""
    return Tables(spark, folder).load("product_transactions")


def load_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments of accepted lots from accepted sites, with the delivery-date rule."""
    return Tables(spark, folder).load("shipments")


def merge_article_feed(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert an article change feed into the current article table by product id."""
    return upsert_current(current, feed, "product_id", "modified_at", ("article_number", "product_name"))


# Parents before the tables that refer to them.
LOAD_ORDER = (
    "categories", "articles", "lots", "sites", "storage_cells", "product_transactions", "shipments",
    "stock_rows", "production_batches", "warehouse_movements", "invoices", "invoice_lines", "materials", "recipes",
)
COUNTS = ("rows_read", "accepted_rows", "rejected_rows")


def load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw table in one run; report rows read, accepted and rejected per table.

    Children are checked against the stored parents.  Copies of a row count as
    read and, if the row fails, as rejected.  Articles are merged to one current
    version per product first, and their rejects are such versions.
    """
    t = Tables(spark, folder)

    def row(table: str, rows: DataFrame, column: str, n=F.count("*")) -> DataFrame:
        counts = [(F.coalesce(n, F.lit(0)) if c == column else F.lit(0)).cast("long").alias(c) for c in COUNTS]
        return rows.agg(*counts).select(F.lit(table).alias("table_name"), *COUNTS)

    rows = []
    for table in LOAD_ORDER:
        rejected = F.count("*") if table == "articles" else F.sum(COPIES)
        rows += [
            row(table, t.load(table), "accepted_rows"),
            row(table, t.raw(table), "rows_read"),
            row(table, t.set_aside(table), "rejected_rows", rejected),
        ]
    return reduce(DataFrame.union, rows).groupBy("table_name").agg(*(F.sum(c).alias(c) for c in COUNTS))
