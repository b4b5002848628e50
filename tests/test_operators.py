"""Single-rule checks, typed loading, GUIDs and touch-on-update on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockledger.operators import checks as C
from stockledger.operators import ledger as LG
from stockledger.operators.defaults import assign_uuid, fill_timestamps
from stockledger.sources.tables import SPECS, load_typed

NOW = dt.datetime(2026, 1, 1)


def _lots(spark, rows):
    return spark.createDataFrame(rows, SPECS["lots"].schema)


def test_row_checks_reject_false_only(spark):
    # Made-up lots: a bad shape, a zero quantity, NULLs where checks must pass.
    rows = [
        ("a", 1, "1234-56-78-901", 1, 5, NOW, None, 1, None, None, 1),
        ("b", 1, "1234-56-78-90", 1, 0, NOW, None, 1, None, None, 1),
        ("c", None, None, 1, None, None, None, None, None, None, 1),
        ("d", 1, "abcd-ef-gh-ijk", 1, -2, NOW, None, 9, True, "{}", 1),
    ]
    lots = _lots(spark, rows)
    assert sorted(r.batch_id for r in C.check_batch_number(lots).collect()) == ["b"]
    assert sorted(r.batch_id for r in C.check_batch_quantity(lots).collect()) == ["b", "d"]
    assert sorted(r.batch_id for r in C.check_not_null(lots, "lots").collect()) == ["c"]


def test_enum_check_reports_ordinals(spark):
    df = spark.createDataFrame(
        [(1, "Поступление"), (2, "поступление"), (3, None), (4, "Корректировка ")], "movement_id long, movement_type string"
    )
    got = {r.movement_id: r.movement_type_ordinal for r in C.check_enum(df, "warehouse_movements").collect()}
    assert got == {2: 0, 4: 0}
    ok = df.select(F.col("movement_id"), F.array_position(F.array(*[F.lit(v) for v in SPECS["warehouse_movements"].enums["movement_type"]]), F.col("movement_type")).alias("o"))
    assert {r.movement_id: r.o for r in ok.collect()}[1] == 1


def test_delivery_and_capacity_checks(spark):
    s = spark.createDataFrame(
        [("x", NOW, NOW + dt.timedelta(days=1), None), ("y", NOW, NOW, None), ("z", NOW, None, NOW - dt.timedelta(days=1)),
         ("w", NOW, None, None)],
        "shipment_id string, shipment_date timestamp_ntz, expected_delivery_date timestamp_ntz, actual_delivery_date timestamp_ntz",
    )
    assert sorted(r.shipment_id for r in C.check_delivery_dates(s).collect()) == ["y", "z"]
    w = spark.createDataFrame([(1, 10, 11), (2, 10, -5), (3, None, 4)], "warehouse_id long, capacity int, current_occupancy int")
    assert [r.warehouse_id for r in C.check_capacity(w).collect()] == [1]


def test_key_checks_with_stored_keys(spark):
    schema = SPECS["sites"].schema
    incoming = spark.createDataFrame(
        [(1, "A1", "n", 1, None, 10, 1, "Cool", True, None), (1, "A1", "n", 1, None, 10, 1, "Cool", True, None),
         (2, "B1", "n", 1, None, 10, 1, None, True, None), (2, "B2", "n", 1, None, 10, 1, None, True, None),
         (3, "C1", "n", 1, None, 10, 1, None, True, None)],
        schema,
    )
    stored = spark.createDataFrame([(3, "Z9", "n", 1, None, 10, 1, None, True, None), (4, "B1", "n", 1, None, 10, 1, None, True, None)], schema)
    pk = sorted(r.warehouse_id for r in C.check_primary_key(incoming, "sites", existing=stored).collect())
    assert pk == [2, 2, 3]
    uq = sorted(r.code for r in C.check_unique(incoming, "sites", existing=stored).collect())
    assert uq == ["B1"]
    cells = spark.createDataFrame([(10, 1, "c", "A", None, None), (11, 9, "c", "A", None, None), (12, None, "c", "A", None, None)], SPECS["storage_cells"].schema)
    assert [r.cell_id for r in C.check_foreign_key(cells, "storage_cells", {"sites": incoming}).collect()] == [11]


def test_load_typed_flags_values_that_do_not_fit(spark):
    raw = spark.createDataFrame(
        [("1", "7", "12.5", "2024-01-01 10:00:00"), ("x", "8", "123456789012.0", "not a time"), (None, None, None, None)],
        "warehouse_id string, product_id string, quantity string, last_updated string",
    )
    rows = load_typed(raw, "stock_rows").collect()
    assert rows[0].type_errors == [] and rows[0].quantity == Decimal("12.500")
    assert sorted(rows[1].type_errors) == ["last_updated", "quantity", "warehouse_id"]
    assert rows[2].type_errors == []


def test_guids_and_clock_defaults(spark):
    df = spark.createDataFrame([("B-1",), ("B-2",), ("B-1",)], "batch_number string")
    seeded = [r.g for r in assign_uuid(df, "g", ["batch_number"]).collect()]
    assert seeded[0] == seeded[2] != seeded[1]
    fresh = assign_uuid(df, "g")
    first = sorted(r.g for r in fresh.collect())
    assert len(set(first)) == 3 and sorted(r.g for r in fresh.collect()) == first
    filled = fill_timestamps(spark.createDataFrame([(1,)], "transaction_id long"), "product_transactions", LG.timestamp_literal(NOW))
    assert filled.first().transaction_date == NOW


def test_touch_on_update_stamps_only_changes(spark):
    old = dt.datetime(2020, 1, 1)
    stock = spark.createDataFrame(
        [(1, 7, Decimal("5"), old), (2, 7, Decimal("5"), old), (3, 8, Decimal("1"), old)],
        "warehouse_id long, product_id long, quantity decimal(10,3), last_updated timestamp_ntz",
    )
    changes = spark.createDataFrame([(1, Decimal("6")), (2, Decimal("5"))], "warehouse_id long, quantity decimal(10,3)")
    got = {r.warehouse_id: (r.quantity, r.last_updated) for r in LG.touch_on_update(stock, changes, LG.timestamp_literal(NOW)).collect()}
    assert got == {1: (Decimal("6.000"), NOW), 2: (Decimal("5.000"), old), 3: (Decimal("1.000"), old)}


def test_deep_trees_take_few_rounds(spark, monkeypatch):
    from stockledger.operators import hierarchy

    rounds = []
    monkeypatch.setattr(hierarchy, "checkpoint", lambda df, real=hierarchy.checkpoint: (rounds.append(1), real(df))[1])
    # A chain of 3,000, a cycle with a node below it, and a node below a missing parent with a child.
    chain = [(i, i - 1 if i else None) for i in range(3000)]
    odd = [(5001, 5002), (5002, 5001), (5003, 5001), (5004, 5004), (6001, 9999), (6002, 6001)]
    nodes = spark.createDataFrame(chain + odd, "id long, parent long")
    paths = {r.id: r for r in hierarchy.root_paths(nodes, "id", "parent").collect()}
    assert len(rounds) < 20
    assert set(paths) == set(range(3000))
    assert all(r.root_id == 0 and r.depth == i and r.path == list(range(i + 1)) for i, r in paths.items())
    kept = {r.id for r in hierarchy.prune_orphans(nodes, "id", "parent").collect()}
    assert kept == set(range(3000)) | {5001, 5002, 5003, 5004}


def test_guids_last_over_reruns(spark, tmp_path):
    from stockledger.operators.defaults import fill_defaults

    rows = [("B-1", 1), ("B-1", 1), ("B-2", None), (None, 2), ("", 2)]
    run = lambda rows: sorted(
        (str(r.batch_number), r.batch_id)
        for r in fill_defaults(
            spark.createDataFrame(rows, "batch_number string, quantity int"), "lots", LG.timestamp_literal(NOW), str(tmp_path / "keys")
        ).collect()
    )
    first = run(rows)
    assert len({guid for _, guid in first}) == 5 and run(rows[::-1]) == first
    more = run(rows + [("B-1", 1), ("B-3", 1)])
    assert set(first) < set(more) and len({guid for _, guid in more}) == 7
