"""Stock ledger jobs against their reference SQL, and the ledger semantics on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockledger.operators import ledger as LG
from stockledger.plans import stock
from tests.conftest import assert_same_rows, duck

JOBS = [
    (stock.resolve_movement_product, stock.RESOLVE_MOVEMENT_PRODUCT_SQL),
    (stock.movement_deltas, stock.MOVEMENT_DELTAS_SQL),
    (stock.apply_receipts, stock.APPLY_RECEIPTS_SQL),
    (stock.apply_write_offs, stock.APPLY_WRITE_OFFS_SQL),
    (stock.apply_movements, stock.APPLY_MOVEMENTS_SQL),
    (stock.apply_sales, stock.APPLY_SALES_SQL),
    (stock.stock_on_hand, stock.STOCK_ON_HAND_SQL),
    (stock.running_stock, stock.RUNNING_STOCK_SQL),
    (stock.negative_stock_rows, stock.NEGATIVE_STOCK_ROWS_SQL),
    (stock.product_stock_flows, stock.PRODUCT_STOCK_FLOWS_SQL),
    (stock.batch_receipt_reconciliation, stock.BATCH_RECEIPT_RECONCILIATION_SQL),
    (stock.stock_turnover, stock.STOCK_TURNOVER_SQL),
    (stock.batch_expiry_exposure, stock.BATCH_EXPIRY_EXPOSURE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stock_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


NOW = dt.datetime(2030, 5, 6, 7, 8, 9)
OLD = dt.datetime(2020, 1, 1)


def _post(spark, stock_rows, deltas):
    s = spark.createDataFrame(stock_rows, "warehouse_id long, product_id long, quantity decimal(10,3), last_updated timestamp_ntz")
    d = spark.createDataFrame(deltas, "product_id long, delta decimal(10,3)")
    rows = LG.apply_deltas(s, d, LG.timestamp_literal(NOW)).collect()
    return {r.warehouse_id: (r.quantity, r.last_updated) for r in rows}


def test_every_stock_row_of_a_product_gets_the_whole_change(spark):
    out = _post(
        spark,
        [(1, 10, Decimal("5"), OLD), (2, 10, Decimal("-1"), OLD), (3, 11, Decimal("0"), OLD)],
        [(10, Decimal("2.5")), (10, Decimal("-0.5")), (12, Decimal("100"))],
    )
    assert out[1] == (Decimal("7.000"), NOW)
    assert out[2] == (Decimal("1.000"), NOW)
    # No delta for product 11; product 12 has no stock row and its delta is lost.
    assert out[3] == (Decimal("0.000"), OLD)


def test_deltas_that_net_to_zero_still_touch_the_row(spark):
    out = _post(spark, [(1, 10, Decimal("5"), OLD)], [(10, Decimal("3")), (10, Decimal("-3"))])
    assert out[1] == (Decimal("5.000"), NOW)


def test_zero_deltas_do_not_touch_the_row(spark):
    out = _post(spark, [(1, 10, Decimal("5"), None)], [(10, Decimal("0"))])
    assert out[1] == (Decimal("5.000"), None)


def test_balance_overflow_fails(spark):
    with pytest.raises(Exception):
        _post(spark, [(1, 10, Decimal("9999999.999"), OLD)], [(10, Decimal("0.001"))])


def test_sign_rule(spark):
    df = spark.createDataFrame(
        [("Поступление", Decimal("2")), ("Списание", Decimal("2")), ("Корректировка", Decimal("2")),
         ("Поступление", Decimal("-1")), ("поступление", Decimal("4"))],
        "t string, q decimal(10,3)",
    )
    got = [r[0] for r in df.select(LG.sign_movement(df.t, df.q)).collect()]
    assert got == [Decimal("2.000"), Decimal("-2.000"), Decimal("0.000"), Decimal("-1.000"), Decimal("0.000")]


def test_running_sum_matches_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(p, i, (i * 7 + p) % 13 - 6, dt.datetime(2024, 1, 1 + (i % 5), i % 24)) for p in (1, 2) for i in range(60)]
    rows += [(1, 1000, 5, None), (1, 1001, -2, None)]
    df = spark.createDataFrame(rows, "p long, id long, v long, t timestamp_ntz")
    order = [F.col("t").asc_nulls_first(), F.col("id")]
    got = LG.running_sum(df, ["p"], order, "v", LG.day_number(F.col("t")), "run")
    w = Window.partitionBy("p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sum_on_a_hot_key_spread_over_buckets(spark):
    """One key holding most rows gets the same totals as one big window."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(1, i, i % 7 - 3, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(3000)]
    rows += [(2, i, 1, dt.datetime(2024, 1, 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "p long, id long, v long, t timestamp_ntz")
    order = [F.col("t").asc_nulls_first(), F.col("id")]
    got = LG.running_sum(df, ["p"], order, "v", LG.hour_number(F.col("t")), "run")
    w = Window.partitionBy("p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    assert sorted(got.collect()) == sorted(df.withColumn("run", F.sum("v").over(w)).collect())
