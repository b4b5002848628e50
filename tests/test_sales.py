"""Sales and movement reports against reference SQL, plus sample and forecast properties."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.plans import sales as S
from stockledger.plans import loads
from tests.conftest import assert_same_rows, duck

JOBS = [
    (S.reconcile_line_totals, S.RECONCILE_LINE_TOTALS_SQL),
    (S.reconcile_invoice_totals, S.RECONCILE_INVOICE_TOTALS_SQL),
    (S.revenue_by_month_status, S.REVENUE_BY_MONTH_STATUS_SQL),
    (S.product_monthly_revenue, S.PRODUCT_MONTHLY_REVENUE_SQL),
    (S.top_products_sold, S.TOP_PRODUCTS_SOLD_SQL),
    (S.movement_monthly_rollup, S.MOVEMENT_MONTHLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


def test_stratified_sample_is_repeatable_and_within_bounds(spark, sf001):
    a = S.stratified_movement_sample(spark, sf001, seed=7)
    b = S.stratified_movement_sample(spark, sf001, seed=7)
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    ids = [r.movement_id for r in ra]
    assert len(ids) == len(set(ids))
    accepted = loads.load_warehouse_movements(spark, sf001)
    per_type = {r.movement_type: r["count"] for r in accepted.groupBy("movement_type").count().collect()}
    kept = {r.movement_type: r["count"] for r in a.groupBy("movement_type").count().collect()}
    for label, n in per_type.items():
        k = kept.get(label, 0)
        assert abs(k - 0.01 * n) <= 3.3 * math.sqrt(0.0099 * n) + 1
    # Every kept row is an unchanged accepted row.
    assert a.exceptAll(accepted).count() == 0
    other = S.stratified_movement_sample(spark, sf001, seed=8).collect()
    assert sorted(other) != ra


def test_demand_forecast_is_non_negative_and_covers_the_horizon(spark, sf001):
    out = S.demand_forecast(spark, sf001, horizon=2)
    rows = out.collect()
    assert rows and all(r.forecast_quantity >= 0 for r in rows)
    assert len({r.forecast_month for r in rows}) == 2
    assert out.groupBy("product_id").count().filter(F.col("count") != 2).count() == 0


def test_demand_forecast_extends_an_exact_trend(spark, tmp_path):
    """Sales growing by 2 a month are forecast to keep growing by 2."""
    import datetime as dt
    import os


    from stockledger.sources.tables import SPECS

    folder = str(tmp_path)
    invoices, lines = [], []
    for m in range(1, 13):
        sale = dt.datetime(2024, m, 15)
        invoices.append((m, sale, 1, f"INV-{m}", None, "Оплачен"))
        lines.append((m, m, 7, None, Decimal(2 * m), Decimal(1), Decimal(2 * m)))
    spark.createDataFrame(invoices, SPECS["invoices"].schema).write.parquet(os.path.join(folder, "invoices.parquet"))
    spark.createDataFrame(lines, SPECS["invoice_lines"].schema).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    spark.createDataFrame([], SPECS["production_batches"].schema).write.parquet(os.path.join(folder, "production_batches.parquet"))
    rows = sorted(S.demand_forecast(spark, folder, horizon=2).collect(), key=lambda r: r.forecast_month)
    assert [r.forecast_month for r in rows] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert [round(r.forecast_quantity, 6) for r in rows] == [26.0, 28.0]
