"""Logistics jobs: cell balances, site occupancy, lot summaries, deliveries.

Balances come from *legs*: each accepted transaction moves its quantity out
of ``(lot, from_cell)`` and into ``(lot, to_cell)``; a NULL cell is no leg.
Legs are summed with partially aggregated ``groupBy``s, so a hot lot in a few
hot cells collapses map-side.  GUIDs of lots are compared in lower case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.json_pairs import json_object_pairs
from stockledger.operators.hierarchy import root_paths
from stockledger.operators.ledger import hour_number, running_sum, timestamp_literal
from stockledger.plans.accepted_sql import with_accepted
from stockledger.plans.context import Tables
from stockledger.sources.tables import (
    SHIPMENT_CANCELLED,
    SHIPMENT_DELIVERED,
    TX_RECEIPT,
    TX_SHIPMENT,
    TX_TRANSFER,
    TX_WRITE_OFF,
)

# Moment used by the as-of jobs when none is given.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
MICROS_PER_HOUR = 3_600_000_000.0


def legs(transactions: DataFrame) -> DataFrame:
    """``batch_id, cell_id, qty_in, qty_out, transaction_date`` per non-NULL side."""
    sides = F.array(
        F.struct(F.col("to_cell_id").alias("cell_id"), F.col("quantity").cast("long").alias("qty_in"),
                 F.lit(0).cast("long").alias("qty_out")),
        F.struct(F.col("from_cell_id").alias("cell_id"), F.lit(0).cast("long").alias("qty_in"),
                 F.col("quantity").cast("long").alias("qty_out")),
    )
    return (
        transactions.select("batch_id", "transaction_date", F.explode(sides).alias("_leg"))
        .select("batch_id", "_leg.cell_id", "_leg.qty_in", "_leg.qty_out", "transaction_date")
        .filter(F.col("cell_id").isNotNull())
    )


def balances(transactions: DataFrame) -> DataFrame:
    """Net quantity per (lot, cell) with what came in and went out."""
    return legs(transactions).groupBy("batch_id", "cell_id").agg(
        F.sum("qty_in").alias("quantity_in"),
        F.sum("qty_out").alias("quantity_out"),
    ).withColumn("net", F.col("quantity_in") - F.col("quantity_out"))


def cell_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Net quantity per lot and cell over all accepted transactions."""
    return balances(Tables(spark, folder).product_transactions.accepted)


def site_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Units held per accepted site from cell balances, against stored occupancy and capacity."""
    t = Tables(spark, folder)
    held = (
        balances(t.product_transactions.accepted)
        .join(t.parent("storage_cells").select("cell_id", "warehouse_id"), "cell_id")
        .groupBy("warehouse_id")
        .agg(F.sum("net").alias("held"))
    )
    sites = t.parent("sites").select("warehouse_id", F.col("current_occupancy").alias("stored_occupancy"), "capacity")
    out = sites.join(held, "warehouse_id", "left").withColumn("held", F.coalesce(F.col("held"), F.lit(0)).cast("long"))
    return out.select(
        "warehouse_id",
        "held",
        "stored_occupancy",
        "capacity",
        (F.col("held") - F.col("stored_occupancy")).alias("drift"),
        (F.col("held") > F.col("capacity")).alias("over_capacity"),
    )


def stock_asof(transactions: DataFrame, as_of: Column) -> DataFrame:
    return (
        legs(transactions.filter(F.col("transaction_date") <= as_of))
        .groupBy("batch_id", "cell_id")
        .agg(
            (F.sum("qty_in") - F.sum("qty_out")).alias("quantity"),
            F.max("transaction_date").alias("last_change"),
        )
    )


def cell_stock_asof(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Net quantity of each lot in each cell as of a moment (transactions up to it)."""
    t = Tables(spark, folder)
    return stock_asof(t.product_transactions.accepted, timestamp_literal(as_of or DEFAULT_AS_OF))


def expired_lots_in_cells(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cells still holding units of lots expired before the moment."""
    t = Tables(spark, folder)
    moment = timestamp_literal(as_of or DEFAULT_AS_OF)
    held = stock_asof(t.product_transactions.accepted, moment).filter(F.col("quantity") > 0)
    lots = t.parent("lots").select(F.lower("batch_id").alias("batch_id"), "expiration_date").filter(
        F.col("expiration_date") < moment
    )
    cells = t.parent("storage_cells").select("cell_id", "warehouse_id")
    return held.join(lots, "batch_id").join(cells, "cell_id", "left").select(
        "batch_id",
        "cell_id",
        "warehouse_id",
        "quantity",
        "expiration_date",
        F.floor(
            F.timestamp_diff("MICROSECOND", F.col("expiration_date"), moment) / F.lit(86_400_000_000)
        ).cast("int").alias("days_expired"),
    )


def _lot_transactions(t: Tables) -> DataFrame:
    tx = t.product_transactions.accepted

    def typed(label: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == label, F.col("quantity").cast("long"))), F.lit(0))

    return tx.groupBy("batch_id").agg(
        typed(TX_RECEIPT).alias("received"),
        typed(TX_TRANSFER).alias("transferred"),
        typed(TX_SHIPMENT).alias("dispatched"),
        typed(TX_WRITE_OFF).alias("written_off"),
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("transaction_type") == TX_SHIPMENT, 1)).alias("dispatches"),
        F.min("transaction_date").alias("first_event"),
        F.max("transaction_date").alias("last_event"),
    )


def _lot_shipments(t: Tables) -> DataFrame:
    return t.shipments.accepted.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("status") == SHIPMENT_DELIVERED, 1)).alias("delivered"),
        F.count(F.when(F.col("status") != SHIPMENT_CANCELLED, 1)).alias("live_shipments"),
    )


def _lots(t: Tables) -> DataFrame:
    return t.parent("lots").select(F.lower("batch_id").alias("batch_id"))


def lot_movement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted lot: quantities by transaction type, counts and first/last event."""
    t = Tables(spark, folder)
    joined = _lots(t).join(_lot_transactions(t), "batch_id", "left").join(_lot_shipments(t), "batch_id", "left")
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return joined.select(
        "batch_id",
        zero("received"),
        zero("transferred"),
        zero("dispatched"),
        zero("written_off"),
        zero("transactions"),
        zero("shipments"),
        zero("delivered"),
        "first_event",
        "last_event",
    )


def shipment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lots whose dispatch transactions and live shipments differ in number."""
    t = Tables(spark, folder)
    joined = _lots(t).join(_lot_transactions(t), "batch_id", "left").join(_lot_shipments(t), "batch_id", "left")
    out = joined.select(
        "batch_id",
        F.coalesce(F.col("dispatches"), F.lit(0)).cast("long").alias("dispatches"),
        F.coalesce(F.col("live_shipments"), F.lit(0)).cast("long").alias("shipments"),
    )
    return out.filter(F.col("dispatches") != F.col("shipments")).withColumn(
        "difference", F.col("dispatches") - F.col("shipments")
    )


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(MICROS_PER_HOUR)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate and mean delay per site and shipping month."""
    s = Tables(spark, folder).shipments.accepted
    delivered = F.col("actual_delivery_date").isNotNull()
    on_time = delivered & F.col("expected_delivery_date").isNotNull() & (
        F.col("actual_delivery_date") <= F.col("expected_delivery_date")
    )
    late = F.col("actual_delivery_date") > F.col("expected_delivery_date")
    agg = s.groupBy("from_warehouse_id", F.trunc("shipment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(on_time, 1)).alias("on_time"),
        F.count(F.when(late, 1)).alias("late"),
        F.avg(F.when(late, _hours("expected_delivery_date", "actual_delivery_date"))).alias("mean_delay_hours"),
    )
    rate = F.when(F.col("on_time") + F.col("late") > 0, F.col("on_time") / (F.col("on_time") + F.col("late")))
    return agg.select(
        "from_warehouse_id", "month", "shipments", "delivered", "on_time", "late",
        rate.cast("double").alias("on_time_rate"), "mean_delay_hours",
    )


def approx_lead_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery lead time (hours) per site.

    ``percentile_approx`` keeps a mergeable sketch per site (partial, then
    final aggregation) and returns actual lead values with rank error about
    1/accuracy of the group size.
    """
    s = Tables(spark, folder).shipments.accepted.filter(F.col("actual_delivery_date").isNotNull())
    lead = _hours("shipment_date", "actual_delivery_date")
    q = F.percentile_approx(lead, [0.5, 0.9, 0.99], accuracy)
    return (
        s.groupBy("from_warehouse_id")
        .agg(F.count(F.lit(1)).alias("delivered"), q.alias("_q"))
        .select(
            "from_warehouse_id",
            "delivered",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
        )
    )


def approx_distinct_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per site and month (HyperLogLog++)."""
    s = Tables(spark, folder).shipments.accepted
    return s.groupBy("from_warehouse_id", F.trunc("shipment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.approx_count_distinct("to_customer_id", rsd).alias("customers"),
    )


def heavy_hitter_lots(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Lots carrying at least ``share`` of all accepted transactions.

    Counts per lot are partial-then-final aggregates (a hot lot collapses
    map-side); the total is a scalar subquery over the same counts.
    """
    tx = Tables(spark, folder).product_transactions.accepted
    counts = tx.groupBy("batch_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.filter(F.col("approx_rows") >= total * F.lit(share))


def _lot_keys(spark: SparkSession, lots) -> DataFrame:
    """Lower-cased lot GUIDs from a list or a one-column DataFrame."""
    if isinstance(lots, DataFrame):
        frame = lots.select(F.col(lots.columns[0]).cast("string").alias("batch_id"))
    else:
        frame = spark.createDataFrame([(v,) for v in lots], "batch_id string")
    return frame.filter(F.col("batch_id").isNotNull()).select(F.lower("batch_id").alias("batch_id")).distinct()


def lot_history(spark: SparkSession, folder: str, lots=None) -> DataFrame:
    """Ordered timeline of transactions and shipments of the given lots (all lots by default).

    ``seq`` numbers a lot's events by time, kind and id.  The numbering is a
    running count computed per (lot, hour) and carried across hours, so a lot
    with a large share of all events is spread over many tasks.
    """
    # Stored rows: the running count reads its events twice.
    t = Tables(spark, folder)
    wanted = _lot_keys(spark, t.raw("lots").select("batch_id") if lots is None else lots)
    tx = t.parent("product_transactions").join(wanted, "batch_id", "left_semi").select(
        "batch_id",
        F.lit("transaction").alias("event_kind"),
        F.col("transaction_id").cast("string").alias("event_id"),
        F.col("transaction_date").alias("event_time"),
        F.col("transaction_type").alias("label"),
        F.col("from_cell_id").cast("string").alias("from_ref"),
        F.col("to_cell_id").cast("string").alias("to_ref"),
        "quantity",
    )
    sh = t.parent("shipments").join(wanted, "batch_id", "left_semi").select(
        "batch_id",
        F.lit("shipment").alias("event_kind"),
        F.col("shipment_id").alias("event_id"),
        F.col("shipment_date").alias("event_time"),
        F.col("status").alias("label"),
        F.col("from_warehouse_id").cast("string").alias("from_ref"),
        F.col("to_customer_id").cast("string").alias("to_ref"),
        F.lit(None).cast("int").alias("quantity"),
    )
    events = tx.unionByName(sh).withColumn("_one", F.lit(1).cast("long"))
    order = [F.col("event_time").asc_nulls_first(), F.col("event_kind"), F.col("event_id")]
    numbered = running_sum(events, ["batch_id"], order, "_one", hour_number(F.col("event_time")), "seq")
    return numbered.select(
        "batch_id", "seq", "event_kind", "event_id", "event_time", "label", "from_ref", "to_ref", "quantity"
    )


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Root, depth and root-first path of every category; unreachable ones flagged."""
    cats = Tables(spark, folder).raw("categories")
    paths = root_paths(cats, "category_id", "parent_category_id")
    return (
        cats.select("category_id")
        .join(paths, "category_id", "left")
        .select(
            "category_id",
            "root_id",
            "depth",
            F.col("path").cast("array<bigint>").alias("path"),
            F.col("root_id").isNotNull().alias("reaches_root"),
        )
    )


def category_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current accepted products directly in, and anywhere below, each reachable category."""
    t = Tables(spark, folder)
    paths = root_paths(t.raw("categories"), "category_id", "parent_category_id")
    products = t.parent("articles").select(F.col("product_category_id").alias("category_id"), "is_active")
    per_category = products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("direct"),
        F.count(F.when(F.col("is_active"), 1)).alias("active"),
    )
    # Each category credits its counts to every category on its root path.
    credited = (
        paths.join(per_category, "category_id")
        .select(F.explode("path").alias("ancestor"), "direct", "active")
        .groupBy("ancestor")
        .agg(F.sum("direct").alias("subtree"), F.sum("active").alias("active_subtree"))
    )
    return (
        paths.select("category_id")
        .join(per_category, "category_id", "left")
        .join(credited, F.col("category_id") == F.col("ancestor"), "left")
        .select(
            "category_id",
            F.coalesce(F.col("direct"), F.lit(0)).cast("long").alias("direct"),
            F.coalesce(F.col("subtree"), F.lit(0)).cast("long").alias("subtree"),
            F.coalesce(F.col("active_subtree"), F.lit(0)).cast("long").alias("active_subtree"),
        )
    )


def technical_parameter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Key/value rows of each current product's technical-parameters JSON."""
    current = Tables(spark, folder).current_articles
    return json_object_pairs(current, "technical_parameters", ["product_id"])


def test_result_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Key/value rows of each lot's test-results JSON."""
    lots = Tables(spark, folder).raw("lots")
    return json_object_pairs(lots, "test_results", ["batch_id"])


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
# As-of jobs use DEFAULT_AS_OF; list lookups use every lot of the raw table.

_LEGS = """
SELECT batch_id, to_cell_id AS cell_id, CAST(quantity AS BIGINT) AS qin, CAST(0 AS BIGINT) AS qout,
       transaction_date
FROM acc_product_transactions WHERE to_cell_id IS NOT NULL
UNION ALL
SELECT batch_id, from_cell_id, 0, quantity, transaction_date
FROM acc_product_transactions WHERE from_cell_id IS NOT NULL
"""

_BALANCES = """
SELECT batch_id, cell_id, CAST(sum(qin) AS BIGINT) AS quantity_in, CAST(sum(qout) AS BIGINT) AS quantity_out,
       CAST(sum(qin) - sum(qout) AS BIGINT) AS net
FROM legs GROUP BY batch_id, cell_id
"""

CELL_BALANCES_SQL = with_accepted("product_transactions", extra={"legs": _LEGS}) + _BALANCES

SITE_OCCUPANCY_SQL = with_accepted(
    "product_transactions", extra={"legs": _LEGS, "balances": _BALANCES}
) + """
SELECT s.warehouse_id, CAST(coalesce(h.held, 0) AS BIGINT) AS held, s.current_occupancy AS stored_occupancy,
       s.capacity, CAST(coalesce(h.held, 0) - s.current_occupancy AS BIGINT) AS drift,
       coalesce(h.held, 0) > s.capacity AS over_capacity
FROM acc_sites s
LEFT JOIN (SELECT c.warehouse_id, sum(b.net) AS held FROM balances b
           JOIN acc_storage_cells c ON b.cell_id = c.cell_id GROUP BY c.warehouse_id) h
  ON s.warehouse_id = h.warehouse_id
"""

_ASOF = """
SELECT batch_id, cell_id, CAST(sum(qin) - sum(qout) AS BIGINT) AS quantity, max(transaction_date) AS last_change
FROM legs WHERE transaction_date <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY batch_id, cell_id
"""

CELL_STOCK_ASOF_SQL = with_accepted("product_transactions", extra={"legs": _LEGS}) + _ASOF

EXPIRED_LOTS_IN_CELLS_SQL = with_accepted(
    "product_transactions", extra={"legs": _LEGS, "stock_asof": _ASOF}
) + """
SELECT a.batch_id, a.cell_id, c.warehouse_id, a.quantity, l.expiration_date,
       CAST(floor(date_diff('microsecond', l.expiration_date, TIMESTAMP '2025-01-01 00:00:00')
                  / 86400000000.0) AS INTEGER) AS days_expired
FROM stock_asof a
JOIN acc_lots l ON a.batch_id = lower(l.batch_id)
LEFT JOIN acc_storage_cells c ON a.cell_id = c.cell_id
WHERE a.quantity > 0 AND l.expiration_date < TIMESTAMP '2025-01-01 00:00:00'
"""

_PER_LOT = {
    "tx": """
SELECT batch_id,
       sum(CASE WHEN transaction_type = 'Поступление' THEN quantity ELSE 0 END) AS received,
       sum(CASE WHEN transaction_type = 'Перемещение' THEN quantity ELSE 0 END) AS transferred,
       sum(CASE WHEN transaction_type = 'Отгрузка' THEN quantity ELSE 0 END) AS dispatched,
       sum(CASE WHEN transaction_type = 'Списание' THEN quantity ELSE 0 END) AS written_off,
       count(*) AS transactions,
       count(*) FILTER (WHERE transaction_type = 'Отгрузка') AS dispatches,
       min(transaction_date) AS first_event, max(transaction_date) AS last_event
FROM acc_product_transactions GROUP BY batch_id
""",
    "sh": """
SELECT batch_id, count(*) AS shipments,
       count(*) FILTER (WHERE status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE status <> 'Cancelled') AS live_shipments
FROM acc_shipments GROUP BY batch_id
""",
}

LOT_MOVEMENT_SUMMARY_SQL = with_accepted("product_transactions", "shipments", extra=_PER_LOT) + """
SELECT lower(l.batch_id) AS batch_id,
       CAST(coalesce(tx.received, 0) AS BIGINT) AS received,
       CAST(coalesce(tx.transferred, 0) AS BIGINT) AS transferred,
       CAST(coalesce(tx.dispatched, 0) AS BIGINT) AS dispatched,
       CAST(coalesce(tx.written_off, 0) AS BIGINT) AS written_off,
       CAST(coalesce(tx.transactions, 0) AS BIGINT) AS transactions,
       CAST(coalesce(sh.shipments, 0) AS BIGINT) AS shipments,
       CAST(coalesce(sh.delivered, 0) AS BIGINT) AS delivered,
       tx.first_event, tx.last_event
FROM acc_lots l
LEFT JOIN tx ON lower(l.batch_id) = tx.batch_id
LEFT JOIN sh ON lower(l.batch_id) = sh.batch_id
"""

SHIPMENT_RECONCILIATION_SQL = with_accepted("product_transactions", "shipments", extra=_PER_LOT) + """
SELECT * FROM (
  SELECT lower(l.batch_id) AS batch_id, CAST(coalesce(tx.dispatches, 0) AS BIGINT) AS dispatches,
         CAST(coalesce(sh.live_shipments, 0) AS BIGINT) AS shipments,
         CAST(coalesce(tx.dispatches, 0) - coalesce(sh.live_shipments, 0) AS BIGINT) AS difference
  FROM acc_lots l
  LEFT JOIN tx ON lower(l.batch_id) = tx.batch_id
  LEFT JOIN sh ON lower(l.batch_id) = sh.batch_id) x
WHERE difference <> 0
"""

DELIVERY_PERFORMANCE_SQL = with_accepted("shipments") + """
SELECT from_warehouse_id, month, shipments, delivered, on_time, late,
       CASE WHEN on_time + late > 0 THEN on_time / (on_time + late) END AS on_time_rate,
       mean_delay_hours
FROM (
  SELECT from_warehouse_id, CAST(date_trunc('month', shipment_date) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS shipments,
         CAST(count(actual_delivery_date) AS BIGINT) AS delivered,
         CAST(count(*) FILTER (WHERE actual_delivery_date <= expected_delivery_date) AS BIGINT) AS on_time,
         CAST(count(*) FILTER (WHERE actual_delivery_date > expected_delivery_date) AS BIGINT) AS late,
         avg(date_diff('microsecond', expected_delivery_date, actual_delivery_date) / 3600000000.0)
           FILTER (WHERE actual_delivery_date > expected_delivery_date) AS mean_delay_hours
  FROM acc_shipments GROUP BY 1, 2) x
"""

HEAVY_HITTER_LOTS_SQL = with_accepted("product_transactions") + """
SELECT batch_id, CAST(count(*) AS BIGINT) AS approx_rows FROM acc_product_transactions
GROUP BY batch_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM acc_product_transactions)
"""

LOT_HISTORY_SQL = with_accepted("product_transactions", "shipments") + """
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY event_time NULLS FIRST, event_kind, event_id)
            AS BIGINT) AS seq,
       event_kind, event_id, event_time, label, from_ref, to_ref, quantity
FROM (
  SELECT batch_id, 'transaction' AS event_kind, CAST(transaction_id AS VARCHAR) AS event_id,
         transaction_date AS event_time, transaction_type AS label,
         CAST(from_cell_id AS VARCHAR) AS from_ref, CAST(to_cell_id AS VARCHAR) AS to_ref, quantity
  FROM acc_product_transactions
  UNION ALL
  SELECT batch_id, 'shipment', shipment_id, shipment_date, status,
         CAST(from_warehouse_id AS VARCHAR), CAST(to_customer_id AS VARCHAR), NULL
  FROM acc_shipments) e
WHERE batch_id IN (SELECT lower(batch_id) FROM lots)
"""

_PATHS = """
SELECT category_id, category_id AS root_id, 0 AS depth, [category_id] AS path
FROM categories WHERE parent_category_id IS NULL
UNION ALL
SELECT c.category_id, p.root_id, p.depth + 1, list_append(p.path, c.category_id)
FROM categories c JOIN paths p ON c.parent_category_id = p.category_id
"""

CATEGORY_PATHS_SQL = with_accepted(extra={"paths": _PATHS}) + """
SELECT c.category_id, p.root_id, CAST(p.depth AS INTEGER) AS depth, p.path,
       p.root_id IS NOT NULL AS reaches_root
FROM categories c LEFT JOIN paths p ON c.category_id = p.category_id
"""

CATEGORY_ARTICLE_COUNTS_SQL = with_accepted("articles", extra={"paths": _PATHS}) + """
SELECT p.category_id,
       CAST((SELECT count(*) FROM acc_articles a WHERE a.product_category_id = p.category_id) AS BIGINT) AS direct,
       CAST((SELECT count(*) FROM acc_articles a JOIN paths q ON a.product_category_id = q.category_id
             WHERE list_contains(q.path, p.category_id)) AS BIGINT) AS subtree,
       CAST((SELECT count(*) FROM acc_articles a JOIN paths q ON a.product_category_id = q.category_id
             WHERE list_contains(q.path, p.category_id) AND a.is_active) AS BIGINT) AS active_subtree
FROM paths p
"""
