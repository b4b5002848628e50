"""Logistics jobs against reference SQL; approximate jobs against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stockledger.plans import logistics as L
from stockledger.plans import loads
from tests.conftest import assert_same_rows, duck

JOBS = [
    (L.cell_balances, L.CELL_BALANCES_SQL),
    (L.site_occupancy, L.SITE_OCCUPANCY_SQL),
    (L.cell_stock_asof, L.CELL_STOCK_ASOF_SQL),
    (L.expired_lots_in_cells, L.EXPIRED_LOTS_IN_CELLS_SQL),
    (L.lot_movement_summary, L.LOT_MOVEMENT_SUMMARY_SQL),
    (L.shipment_reconciliation, L.SHIPMENT_RECONCILIATION_SQL),
    (L.delivery_performance, L.DELIVERY_PERFORMANCE_SQL),
    (L.heavy_hitter_lots, L.HEAVY_HITTER_LOTS_SQL),
    (L.lot_history, L.LOT_HISTORY_SQL),
    (L.category_paths, L.CATEGORY_PATHS_SQL),
    (L.category_article_counts, L.CATEGORY_ARTICLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


def test_lead_time_quantiles_are_within_rank_bounds(spark, sf001):
    shipments = loads.load_shipments(spark, sf001).filter(F.col("actual_delivery_date").isNotNull())
    lead = F.timestamp_diff("MICROSECOND", F.col("shipment_date"), F.col("actual_delivery_date")) / 3.6e9
    groups: dict[int, list[float]] = {}
    for r in shipments.select("from_warehouse_id", lead.alias("lead")).collect():
        groups.setdefault(r.from_warehouse_id, []).append(r.lead)
    for r in L.approx_lead_time_quantiles(spark, sf001).collect():
        values = sorted(groups[r.from_warehouse_id])
        n = len(values)
        assert r.delivered == n
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            allowed = set(values[max(0, target - 1 - slack): target + slack])
            assert got in allowed


def test_distinct_customers_within_five_percent(spark, sf001):
    s = loads.load_shipments(spark, sf001)
    exact = {
        (r.from_warehouse_id, r.month): r.n
        for r in s.groupBy("from_warehouse_id", F.trunc("shipment_date", "month").alias("month"))
        .agg(F.count_distinct("to_customer_id").alias("n"))
        .collect()
    }
    for r in L.approx_distinct_customers(spark, sf001).collect():
        n = exact[(r.from_warehouse_id, r.month)]
        assert (r.customers == 0) == (n == 0)
        assert abs(r.customers - n) <= 0.05 * n


def test_json_pairs_on_made_up_text(spark):
    from stockledger.functions.json_pairs import json_object_pairs

    # Made-up parameter texts covering well-formed, empty, repeated-key and malformed cases.
    rows = [
        (1, '{"voltage": 230, "name": "M1", "interfaces": ["RS-485", "optical"], "ok": true}'),
        (2, "{}"),
        (3, '{"a": 1, "a": 2}'),
        (4, '{"score": '),
        (5, "n/a"),
        (6, ""),
        (7, None),
        (8, "[1, 2]"),
        (9, '{"a": {"b": [1, 2]}}'),
        (10, '{"a": 1} trailing'),
    ]
    df = spark.createDataFrame(rows, "id long, t string")
    def order(r):
        return tuple((x is None, str(x)) for x in r)

    got = sorted(
        ((r.id, r.key, r.value, r.well_formed) for r in json_object_pairs(df, "t", ["id"]).collect()),
        key=order,
    )
    assert got == sorted([
        (1, "voltage", "230", True), (1, "name", "M1", True),
        (1, "interfaces", '["RS-485","optical"]', True), (1, "ok", "true", True),
        (2, None, None, True),
        (3, "a", "2", True),
        (4, None, None, False), (5, None, None, False), (6, None, None, False),
        (8, None, None, False),
        (9, "a", '{"b":[1,2]}', True),
        (10, None, None, False),
    ], key=order)


def test_pairs_jobs_cover_each_non_null_text(spark, sf001):
    pairs = L.technical_parameter_pairs(spark, sf001)
    current = loads.merge_article_versions(spark, sf001).filter(F.col("technical_parameters").isNotNull())
    assert pairs.select("product_id").distinct().count() == current.count()
    lots = L.test_result_pairs(spark, sf001)
    assert lots.filter(~F.col("well_formed")).filter(F.col("key").isNotNull()).count() == 0
