"""Validation rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockledger.operators import ledger as LG
from stockledger.operators import loads as L
from stockledger.operators.validate import validate
from stockledger.sources.tables import SPECS, ADJUSTMENT, RECEIPT, WRITE_OFF


def _categories(spark, rows):
    return spark.createDataFrame(rows, SPECS["categories"].schema)


def test_category_tree_rules(spark):
    rows = [
        (1, "root", "R", None, None),
        (2, "child", "C2", None, 1),
        (3, "grandchild", "C3", None, 2),
        (4, "self parent", "S4", None, 4),
        (5, "cycle a", "Y5", None, 6),
        (6, "cycle b", "Y6", None, 5),
        (7, "missing parent", "M7", None, 99),
        (8, "under missing", "M8", None, 7),
        (9, "under 8", "M9", None, 8),
        (10, "code too long", "ABCDEFGHIJK", None, 1),
        (11, "under too long", "L11", None, 10),
        (12, "dup code a", "DUP", None, 1),
        (13, "dup code b", "DUP", None, 1),
        (14, None, "N14", None, 1),
        (15, "trailing blanks ok", "T15       ", None, 1),
        (16, "cycle with bad member", "Z16", None, 17),
        (17, None, "Z17", None, 16),
    ]
    v = L.validate_categories(_categories(spark, rows))
    accepted = sorted(r.category_id for r in v.accepted.collect())
    assert accepted == [1, 2, 3, 4, 5, 6, 15]
    rules = {r.category_id: sorted(r.rules) for r in v.rejected.collect()}
    assert rules[7] == ["foreign_key"] and rules[8] == ["foreign_key"] and rules[9] == ["foreign_key"]
    assert rules[10] == ["length"] and rules[11] == ["foreign_key"]
    assert rules[12] == ["unique"] and rules[13] == ["unique"]
    assert rules[14] == ["not_null"]
    assert rules[16] == ["foreign_key"] and "not_null" in rules[17]


def test_copies_clashes_and_null_keys(spark):
    spec = SPECS["stock_rows"]
    t = dt.datetime(2021, 1, 1)
    rows = [
        (1, 10, Decimal("1"), t), (1, 10, Decimal("1"), t), (1, 10, Decimal("1"), t),  # a replay
        (2, 10, Decimal("1"), t), (2, 11, Decimal("1"), t),  # a clash
        (3, None, Decimal("1"), None),  # a required column missing
        (4, 12, Decimal("-5"), None),  # negative is fine
    ]
    v = L.validate_stock_rows(spark.createDataFrame(rows, spec.schema))
    assert sorted(r.warehouse_id for r in v.accepted.collect()) == [1, 4]
    counts = {r.rule: r.rows for r in v.rule_counts().collect()}
    assert counts == {"primary_key": 2, "not_null": 1}


def _replay(stock, moves, batches, lines):
    """Row-by-row replay of the two insert triggers."""
    qty = {w: q for w, _, q in stock}
    touched = set()
    product_of = dict(batches)
    for kind, batch, q in moves:
        sign = 1 if kind == RECEIPT else -1 if kind == WRITE_OFF else 0
        product = product_of.get(batch)
        for w, p, _ in stock:
            if p == product and sign and q != 0:
                qty[w] += sign * q
                touched.add(w)
    for product, q in lines:
        for w, p, _ in stock:
            if p == product and q != 0:
                qty[w] -= q
                touched.add(w)
    return qty, touched


amounts = st.decimals(min_value=-50, max_value=50, places=3, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stock=st.lists(st.tuples(st.integers(1, 4), amounts), min_size=1, max_size=5),
    moves=st.lists(st.tuples(st.sampled_from([RECEIPT, WRITE_OFF, ADJUSTMENT]), st.integers(1, 5), amounts), max_size=12),
    lines=st.lists(st.tuples(st.integers(1, 5), amounts), max_size=8),
)
def test_posting_equals_a_row_by_row_replay(spark, stock, moves, lines):
    stock_rows = [(i + 1, p, q) for i, (p, q) in enumerate(stock)]
    batches = [(b, b % 4 + 1) for b in range(1, 6)]
    s = spark.createDataFrame(
        [(w, p, q, None) for w, p, q in stock_rows], "warehouse_id long, product_id long, quantity decimal(10,3), last_updated timestamp_ntz"
    )
    m = spark.createDataFrame(
        [(i, b, None, q, k) for i, (k, b, q) in enumerate(moves)],
        "movement_id long, batch_id long, movement_date timestamp_ntz, quantity decimal(10,3), movement_type string",
    )
    b = spark.createDataFrame(batches, "batch_id long, product_id long")
    ln = spark.createDataFrame([(i, p, q) for i, (p, q) in enumerate(lines)], "sale_item_id long, product_id long, quantity decimal(10,3)")
    ln = ln.withColumn("sale_id", F.lit(1).cast("long"))
    now = dt.datetime(2030, 1, 1)
    got = {r.warehouse_id: (r.quantity, r.last_updated) for r in LG.apply_deltas(s, LG.ledger_deltas(m, b, ln), LG.timestamp_literal(now)).collect()}
    qty, touched = _replay(stock_rows, moves, batches, lines)
    assert {w: v[0] for w, v in got.items()} == qty
    assert {w for w, v in got.items() if v[1] == now} == touched


def test_keys_are_checked_on_one_read_of_the_rows(spark, tmp_path):
    path = str(tmp_path / "lots")
    spark.createDataFrame([], SPECS["lots"].schema).write.parquet(path)
    flagged = validate(spark.read.parquet(path), SPECS["lots"]).flagged
    assert flagged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_merging_copies_and_counting_keys_take_one_shuffle(spark, tmp_path):
    for table, shuffles in (("invoices", 1), ("shipments", 1), ("lots", 2)):  # lots have unique numbers besides
        path = str(tmp_path / table)
        spark.createDataFrame([], SPECS[table].schema).write.parquet(path)
        flagged = validate(spark.read.parquet(path), SPECS[table]).flagged
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles, plan
