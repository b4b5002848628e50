"""Text feeds: every value and line against the reference SQL, and ids that keep rising from feed to feed."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.functions.text_values import parsed
from stockledger.plans import feeds
from stockledger.sources.tables import SPECS
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["type_violations", "append_movement_feed"])
def test_feed_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    want = duck(folder).sql(getattr(feeds, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(getattr(feeds, name)(spark, folder).collect(), want, f"{name} on {which}")


def test_only_fitting_text_is_read(spark):
    cases = {
        "bigint": {"12": 12, "-3": -3, "+3": None, " 3": None, "3\n": None, "1.0": None, "9" * 19: None, "٣": None},
        "decimal(10,3)": {"1.0005": Decimal("1.001"), "-1.0005": Decimal("-1.001"), "9999999.9995": None, "1,5": None, "1e3": None, ".5": None},
        "timestamp_ntz": {"2024-02-30 00:00:00": None, "2024-02-29": None, "2024-01-01 24:00:00": None},
    }
    for kind, values in cases.items():
        rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", parsed(F.col("v"), kind).alias("p")).collect()
        assert {r.v: r.p for r in rows} == values


def test_ids_rise_from_feed_to_feed(spark, tmp_path):
    spec = SPECS["warehouse_movements"]
    label = spec.enums["movement_type"][0]
    stored = str(tmp_path / "movements")
    spark.createDataFrame([(7, 1, None, Decimal(1), label, None, None)], spec.schema).write.parquet(stored)
    batches = spark.createDataFrame([(1,)], "batch_id long")
    kinds = "line_id long, " + ", ".join(f"{c} string" for c in spec.column_names)

    def load(*ids):
        lines = spark.createDataFrame([(i, m, "1", None, "2.5", label, None, None) for i, m in enumerate(ids)], kinds)
        rows = feeds.append_movements(lines, stored, str(tmp_path / "aside"), batches).collect()
        return [(r.movement_id, r.accepted) for r in sorted(rows)]

    assert load(None, "7", "9", "9", "") == [(10, True), (7, False), (9, True), (9, False), (11, True)]
    assert load(None, None, "x") == [(12, True), (13, True), (None, False)]
    assert sorted(r.movement_id for r in spark.read.parquet(stored).collect()) == [7, 9, 10, 11, 12, 13]
    aside = spark.read.parquet(str(tmp_path / "aside"))
    assert sorted((r.movement_id, *r.rules) for r in aside.collect()) == [("7", "primary_key"), ("9", "primary_key"), ("x", "type")]
