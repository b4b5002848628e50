"""Physical plans: JVM-only batch jobs, no cross joins, pruning and pushdown at the scan."""

from __future__ import annotations

import pytest

from stockledger.plans import keys, logistics, lookups, quality, sales, stock
from stockledger.plans.context import Tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def posted_stock(spark, folder):
    """Stock on hand before it is written: its own job returns the written snapshot."""
    return stock.stock_on_hand_of(Tables(spark, folder))


JOBS = [
    posted_stock,
    stock.running_stock,
    stock.product_stock_flows,
    logistics.cell_balances,
    logistics.lot_history,
    logistics.technical_parameter_pairs,
    logistics.category_article_counts,
    sales.revenue_by_month_status,
    sales.product_monthly_revenue,
    quality.rejected_rows_report,
    quality.foreign_key_orphans,
    lookups.transactions_by_lot,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_batch_plans_stay_in_the_jvm_without_cross_joins(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in CROSS_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(keys.seeded_lot_guids(spark, sf001))
    assert "ReadSchema: struct<batch_number:string>" in plan


def test_time_ranges_reach_the_scan(spark, sf001):
    plan = plan_text(lookups.lots_by_date(spark, sf001))
    assert "PushedFilters" in plan and "creation_date" in plan.split("PushedFilters")[1][:400]


def test_codegen_covers_the_posting(spark, sf001):
    df = posted_stock(spark, sf001)
    df.collect()
    plan = plan_text(df)
    assert "isFinalPlan=true" in plan and "*(" in plan
