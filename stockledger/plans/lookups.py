"""Lookups over the accepted tables: by article, category, product, status, lot and time.

A list parameter may be a Python list (its size is known, so it is broadcast
when small) or a one-column DataFrame of any size (an ordinary semi join, which
adaptive execution turns into a broadcast when it measures the side small).
Repeated values never add rows and NULL matches nothing.  Time ranges are
half-open.  When no list is given a job looks up every key present in the raw
tables, and the default time ranges are the fixed windows named below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.operators.ledger import timestamp_literal
from stockledger.plans.accepted_sql import with_accepted
from stockledger.plans.context import Tables
from stockledger.sources.store import read_clustered, write_clustered
from stockledger.sources.tables import KNOWN_LOT_STATUS_IDS

LOTS_WINDOW = (dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1))
TRANSACTIONS_WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))
SHIPPING_WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
EXPECTED_WINDOW = (dt.datetime(2024, 2, 1), dt.datetime(2025, 1, 1))


def key_frame(spark: SparkSession, values, name: str, dtype: T.DataType, lower: bool = False) -> DataFrame:
    """Distinct non-NULL keys as a one-column DataFrame ``name``."""
    if isinstance(values, DataFrame):
        frame = values.select(F.col(values.columns[0]).cast(dtype).alias(name))
    else:
        frame = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, dtype)]))
    frame = frame.filter(F.col(name).isNotNull())
    if lower:
        frame = frame.select(F.lower(name).alias(name))
    return frame.distinct()


def products_by_article(spark: SparkSession, folder: str, articles=None) -> DataFrame:
    """Current accepted products whose article number equals a listed value exactly."""
    t = Tables(spark, folder)
    wanted = key_frame(spark, t.raw("articles").select("article_number") if articles is None else articles,
                       "article_number", T.StringType())
    products = t.parent("articles")
    return products.join(wanted, "article_number", "left_semi").select(*products.columns)


def products_by_category(spark: SparkSession, folder: str, categories=None) -> DataFrame:
    """Current accepted products directly in the listed categories, with the category name."""
    t = Tables(spark, folder)
    ids = t.raw("categories").select("category_id") if categories is None else categories
    wanted = key_frame(spark, ids, "product_category_id", T.LongType())
    names = t.parent("categories").select(
        F.col("category_id").alias("product_category_id"), "category_name"
    )
    return (
        t.parent("articles").join(wanted, "product_category_id", "left_semi")
        .join(names, "product_category_id")
        .select("product_id", "article_number", "product_name", "product_category_id", "category_name")
    )


def _accepted_lots(t: Tables) -> DataFrame:
    return t.parent("lots")


def lots_by_product(spark: SparkSession, folder: str, products=None) -> DataFrame:
    """Accepted lots of the listed products."""
    t = Tables(spark, folder)
    ids = t.raw("articles").select("product_id") if products is None else products
    wanted = key_frame(spark, ids, "product_id", T.LongType())
    return _accepted_lots(t).join(wanted, "product_id", "left_semi").select(
        "batch_id", "product_id", "batch_number", "quantity", "creation_date", "status_id"
    )


def lots_by_status(spark: SparkSession, folder: str, statuses=KNOWN_LOT_STATUS_IDS) -> DataFrame:
    """Accepted lots in the listed statuses."""
    t = Tables(spark, folder)
    wanted = key_frame(spark, statuses, "status_id", T.LongType())
    return _accepted_lots(t).join(wanted, "status_id", "left_semi").select(
        "batch_id", "product_id", "batch_number", "status_id", "quality_check", "creation_date"
    )


def lots_by_date(spark: SparkSession, folder: str, start=LOTS_WINDOW[0], end=LOTS_WINDOW[1]) -> DataFrame:
    """Accepted lots created in ``[start, end)``."""
    lo, hi = timestamp_literal(start), timestamp_literal(end)
    lots = _accepted_lots(Tables(spark, folder))
    return lots.filter((F.col("creation_date") >= lo) & (F.col("creation_date") < hi)).select(
        "batch_id", "product_id", "batch_number", "creation_date", "expiration_date", "quantity"
    )


def transactions_by_lot(spark: SparkSession, folder: str, lots=None) -> DataFrame:
    """Accepted transactions of the listed lots (GUIDs matched case-insensitively).

    Without a list, the lots named by raw shipments are traced.
    """
    t = Tables(spark, folder)
    ids = t.raw("shipments").select("batch_id") if lots is None else lots
    wanted = key_frame(spark, ids, "batch_id", T.StringType(), lower=True)
    tx = t.product_transactions.accepted
    return tx.join(wanted, "batch_id", "left_semi").select(*tx.columns)


def transactions_by_date(
    spark: SparkSession, folder: str, start=TRANSACTIONS_WINDOW[0], end=TRANSACTIONS_WINDOW[1]
) -> DataFrame:
    """Accepted transactions with ``start <= transaction_date < end``."""
    lo, hi = timestamp_literal(start), timestamp_literal(end)
    tx = Tables(spark, folder).product_transactions.accepted
    return tx.filter((F.col("transaction_date") >= lo) & (F.col("transaction_date") < hi))


def shipments_by_dates(
    spark: SparkSession,
    folder: str,
    ship_start=SHIPPING_WINDOW[0],
    ship_end=SHIPPING_WINDOW[1],
    exp_start=EXPECTED_WINDOW[0],
    exp_end=EXPECTED_WINDOW[1],
) -> DataFrame:
    """Accepted shipments shipped in a range, optionally expected in a second range."""
    s = Tables(spark, folder).shipments.accepted
    cond = (F.col("shipment_date") >= timestamp_literal(ship_start)) & (
        F.col("shipment_date") < timestamp_literal(ship_end)
    )
    if exp_start is not None and exp_end is not None:
        cond = cond & (F.col("expected_delivery_date") >= timestamp_literal(exp_start)) & (
            F.col("expected_delivery_date") < timestamp_literal(exp_end)
        )
    return s.filter(cond).select(
        "shipment_id", "batch_id", "from_warehouse_id", "shipment_date", "expected_delivery_date", "status"
    )


def write_clustered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted transactions to a store with a folder per month, and return it."""
    t = Tables(spark, folder)
    path = f"{t.store}/clustered/product_transactions"
    write_clustered(t.product_transactions.accepted, path)
    return read_clustered(spark, path).withColumn("transaction_month", F.col("transaction_month").cast("date"))


# Reference SQL (DuckDB) for the jobs above with their default parameters.

PRODUCTS_BY_ARTICLE_SQL = with_accepted("articles") + """
SELECT * FROM acc_articles WHERE article_number IN (SELECT article_number FROM articles)
"""

PRODUCTS_BY_CATEGORY_SQL = with_accepted("articles") + """
SELECT a.product_id, a.article_number, a.product_name, a.product_category_id, c.category_name
FROM acc_articles a JOIN acc_categories c ON a.product_category_id = c.category_id
WHERE a.product_category_id IN (SELECT category_id FROM categories)
"""

LOTS_BY_PRODUCT_SQL = with_accepted("lots") + """
SELECT batch_id, product_id, batch_number, quantity, creation_date, status_id FROM acc_lots
WHERE product_id IN (SELECT product_id FROM articles)
"""

LOTS_BY_STATUS_SQL = with_accepted("lots") + """
SELECT batch_id, product_id, batch_number, status_id, quality_check, creation_date FROM acc_lots
WHERE status_id IN (1, 2, 3, 4, 5)
"""

LOTS_BY_DATE_SQL = with_accepted("lots") + """
SELECT batch_id, product_id, batch_number, creation_date, expiration_date, quantity FROM acc_lots
WHERE creation_date >= TIMESTAMP '2023-01-01 00:00:00' AND creation_date < TIMESTAMP '2024-01-01 00:00:00'
"""

TRANSACTIONS_BY_LOT_SQL = with_accepted("product_transactions") + """
SELECT * FROM acc_product_transactions WHERE batch_id IN (SELECT lower(batch_id) FROM shipments)
"""

TRANSACTIONS_BY_DATE_SQL = with_accepted("product_transactions") + """
SELECT * FROM acc_product_transactions
WHERE transaction_date >= TIMESTAMP '2024-01-01 00:00:00' AND transaction_date < TIMESTAMP '2024-07-01 00:00:00'
"""

SHIPMENTS_BY_DATES_SQL = with_accepted("shipments") + """
SELECT shipment_id, batch_id, from_warehouse_id, shipment_date, expected_delivery_date, status
FROM acc_shipments
WHERE shipment_date >= TIMESTAMP '2024-01-01 00:00:00' AND shipment_date < TIMESTAMP '2025-01-01 00:00:00'
  AND expected_delivery_date >= TIMESTAMP '2024-02-01 00:00:00'
  AND expected_delivery_date < TIMESTAMP '2025-01-01 00:00:00'
"""

WRITE_CLUSTERED_TRANSACTIONS_SQL = with_accepted("product_transactions") + """
SELECT *, CAST(transaction_date AS DATE) AS transaction_day,
       CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month
FROM acc_product_transactions
"""
