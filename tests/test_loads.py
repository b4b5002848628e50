"""Each load job accepts exactly the rows its reference SQL accepts."""

from __future__ import annotations

import pytest

from stockledger.plans import loads
from stockledger.plans.accepted_sql import accepted_rows_sql
from tests.conftest import assert_same_rows, duck

LOADS = [
    (loads.load_stock_rows, "stock_rows"),
    (loads.load_production_batches, "production_batches"),
    (loads.load_warehouse_movements, "warehouse_movements"),
    (loads.load_invoices, "invoices"),
    (loads.load_invoice_lines, "invoice_lines"),
    (loads.load_categories, "categories"),
    (loads.merge_article_versions, "current_articles"),
    (loads.load_articles, "articles"),
    (loads.load_lots, "lots"),
    (loads.load_sites, "sites"),
    (loads.load_storage_cells, "storage_cells"),
    (loads.load_product_transactions, "product_transactions"),
    (loads.load_shipments, "shipments"),
]


@pytest.mark.parametrize("job,table", LOADS, ids=[j.__name__ for j, _ in LOADS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_matches_sql(spark, request, which, job, table):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).collect()
    want = duck(folder).sql(accepted_rows_sql(table)).fetchall()
    assert_same_rows(got, want, f"{job.__name__} on {which}")


def test_article_feed_upsert_is_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    feed = spark.read.parquet(f"{sf001}/articles.parquet")
    first = loads.merge_article_versions(spark, sf001)
    # Start from an older state: the earliest version of each product.
    older = feed.orderBy("modified_at").dropDuplicates(["product_id"])
    once = loads.merge_article_feed(older, feed)
    twice = loads.merge_article_feed(once, feed)
    assert sorted(once.collect()) == sorted(first.collect())
    assert sorted(twice.collect()) == sorted(once.collect())
    assert once.groupBy("product_id").count().filter(F.col("count") > 1).count() == 0


def test_keys_hold_across_loads(spark, tmp_path):
    """A replayed load adds nothing; a stored key with other content is set aside."""
    from pyspark.sql import functions as F

    from stockledger.operators.loads import validate_sites
    from stockledger.sources.store import append_validated
    from stockledger.sources.tables import SPECS

    row = lambda i, name: (i, f"C{i}", name, 1, None, 10, 1, None, True, None)
    load = lambda *rows: append_validated(
        validate_sites(spark.createDataFrame(list(rows), SPECS["sites"].schema)), str(tmp_path / "t"), str(tmp_path / "q")
    )
    load(row(1, "north"), row(2, "south"))
    load(row(1, "north"), row(2, "other"), row(3, "east"))
    table = spark.read.parquet(str(tmp_path / "t"))
    assert sorted((r.warehouse_id, r.name) for r in table.collect()) == [(1, "north"), (2, "south"), (3, "east")]
    aside = spark.read.parquet(str(tmp_path / "q")).filter(F.size("rules") > 0).collect()
    assert [(r.warehouse_id, r.name, r.rules) for r in aside] == [(2, "other", ["primary_key"])]


def _append(tmp_path, validation):
    from stockledger.sources.store import append_validated

    append_validated(validation, str(tmp_path / "t"), str(tmp_path / "q"))


def test_new_movements_of_a_later_load_get_higher_ids(spark, tmp_path):
    from decimal import Decimal

    from stockledger.operators.loads import validate_warehouse_movements
    from stockledger.sources.tables import RECEIPT, SPECS

    batches = spark.createDataFrame([(1, 5)], "batch_id long, product_id long")
    row = lambda i, quantity: (i, 1, None, Decimal(quantity), RECEIPT, None, None)
    load = lambda *rows: _append(
        tmp_path, validate_warehouse_movements(spark.createDataFrame(list(rows), SPECS["warehouse_movements"].schema), batches)
    )
    load(row(7, 1), row(None, 2), row(None, 3))
    load(row(3, 4), row(None, 5))
    stored = spark.read.parquet(str(tmp_path / "t")).collect()
    assert sorted((r.movement_id, int(r.quantity)) for r in stored) == [(3, 4), (7, 1), (8, 2), (9, 3), (10, 5)]
    assert spark.read.parquet(str(tmp_path / "q")).count() == 0


def test_unique_values_and_guids_in_any_case_hold_across_loads(spark, tmp_path):
    import datetime as dt

    from stockledger.operators.loads import validate_lots
    from stockledger.sources.tables import SPECS

    articles = spark.createDataFrame([(1,)], "product_id long")
    made = dt.datetime(2024, 1, 1)
    row = lambda guid, number: (guid, 1, number, 1, 5, made, None, 1, True, None, 1)
    load = lambda *rows: _append(tmp_path, validate_lots(spark.createDataFrame(list(rows), SPECS["lots"].schema), articles))
    load(row("aa", "1234-56-78-901"))
    load(row("AA", "1234-56-78-901"), row("bb", "1234-56-78-901"), row("Aa", "1234-56-78-902"), row("cc", "1234-56-78-903"))
    load(row("AA", "1234-56-78-901"), row("AB", "1234-56-78-904"))
    stored = spark.read.parquet(str(tmp_path / "t")).collect()
    assert sorted(r.batch_id for r in stored) == ["AB", "aa", "cc"]
    aside = {r.batch_id: r.rules for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert aside["bb"] and "unique" in aside["bb"] and "primary_key" in aside["Aa"]
