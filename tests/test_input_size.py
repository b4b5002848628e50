"""Work that must not grow with the session's partitions, and shares of tasks that must not grow with the input."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from stockledger import session
from stockledger.operators.hierarchy import _climb
from stockledger.plans import logistics
from stockledger.plans.context import Tables
from stockledger.sources.tables import SPECS
from stockledger.streaming.stock import stream_stock_on_hand


@pytest.fixture
def empty_tables(spark, tmp_path):
    for name, spec in SPECS.items():
        spark.createDataFrame([], spec.schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_stock_stream_stores_each_static_table_once(spark, empty_tables):
    folder = session.ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/rdd-*"))
    assert stream_stock_on_hand(spark, empty_tables).count() == 0
    assert set(glob.glob(f"{folder}/rdd-*")) == before


def test_small_trees_are_climbed_in_few_tasks(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 9)], "id long, parent long")
    ended = _climb(nodes.repartition(6), "id", "parent")
    assert {(r._id, r._lost) for r in ended.collect()} == {(1, False), (2, False), (3, False), (4, True)}
    assert ended.rdd.getNumPartitions() == 1


def test_larger_inputs_are_dealt_to_more_partitions(spark, empty_tables, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    monkeypatch.setattr(session, "INPUT_PER_PARTITION", 100)
    try:
        raw = Tables(spark, empty_tables).raw("stock_rows")
        dealt = int(spark.conf.get(name))
        plan = raw.groupBy("product_id").agg(F.sum("quantity"))._jdf.queryExecution().executedPlan().toString()
        assert dealt > 50 and f", {dealt})" in plan
    finally:
        spark.conf.unset(name)
        if before:
            spark.conf.set(name, before)


def test_lot_history_validates_its_events_once(spark, empty_tables):
    read = logistics.lot_history(spark, empty_tables).inputFiles()
    assert read and not [f for f in read if "product_transactions.parquet" in f or "shipments.parquet" in f]
