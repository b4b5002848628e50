"""Lookups, the clustered store and the validated-append sink."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockledger.plans import keys, lookups
from stockledger.plans.context import Tables
from stockledger.sources import store
from tests.conftest import assert_same_rows, duck

JOBS = [
    (lookups.products_by_article, lookups.PRODUCTS_BY_ARTICLE_SQL),
    (lookups.products_by_category, lookups.PRODUCTS_BY_CATEGORY_SQL),
    (lookups.lots_by_product, lookups.LOTS_BY_PRODUCT_SQL),
    (lookups.lots_by_status, lookups.LOTS_BY_STATUS_SQL),
    (lookups.lots_by_date, lookups.LOTS_BY_DATE_SQL),
    (lookups.transactions_by_lot, lookups.TRANSACTIONS_BY_LOT_SQL),
    (lookups.transactions_by_date, lookups.TRANSACTIONS_BY_DATE_SQL),
    (lookups.shipments_by_dates, lookups.SHIPMENTS_BY_DATES_SQL),
    (lookups.write_clustered_transactions, lookups.WRITE_CLUSTERED_TRANSACTIONS_SQL),
    (keys.seeded_lot_guids, keys.SEEDED_LOT_GUIDS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lookup_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


def test_list_parameters_repeat_null_and_case(spark, sf001):
    some = [r.article_number for r in lookups.products_by_article(spark, sf001).limit(3).collect()]
    got = lookups.products_by_article(spark, sf001, some + some + [None, "no-such-article"])
    assert sorted(r.article_number for r in got.collect()) == sorted(some)
    lots = [r.batch_id for r in lookups.transactions_by_lot(spark, sf001).select("batch_id").distinct().limit(2).collect()]
    upper = lookups.transactions_by_lot(spark, sf001, [x.upper() for x in lots])
    lower = lookups.transactions_by_lot(spark, sf001, lots)
    assert upper.count() == lower.count() > 0


def test_clustered_store_prunes_months(spark, sf001, tmp_path):
    tx = Tables(spark, sf001).product_transactions.accepted
    path = str(tmp_path / "tx")
    store.write_clustered(tx, path)
    months = {p.name for p in (tmp_path / "tx").iterdir() if p.name.startswith("transaction_month=")}
    assert len(months) > 12
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 15)
    got = store.clustered_transactions_between(spark, path, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_month" in plan
    want = lookups.transactions_by_date(spark, sf001, start, end)
    assert got.drop("transaction_day", "transaction_month").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_strict_append_writes_nothing_on_rejects(spark, sf001, tmp_path):
    v = Tables(spark, sf001).stock_rows
    with pytest.raises(store.RejectedRows):
        store.append_validated(v, str(tmp_path / "stock"), mode="strict")
    assert not (tmp_path / "stock").exists()
    store.append_validated(v, str(tmp_path / "stock"), str(tmp_path / "quarantine"))
    accepted = spark.read.parquet(str(tmp_path / "stock"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert accepted.count() == v.accepted.count()
    assert quarantined.filter(F.size("rules") == 0).count() == 0
    raw = Tables(spark, sf001).raw("stock_rows").count()
    assert raw == quarantined.agg(F.sum("_copies")).first()[0] + Tables(spark, sf001).distinct("stock_rows").join(
        v.accepted, "warehouse_id", "left_semi").agg(F.sum("_copies")).first()[0]
