"""Monthly accounts and planning jobs against their reference SQL, and the combined load."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockledger.operators.materials import producible
from stockledger.plans import loads, planning
from stockledger.plans.accepted_sql import accepted_rows_sql
from tests.conftest import assert_same_rows, duck

JOBS = [
    (planning.monthly_stock_ledger, planning.MONTHLY_STOCK_LEDGER_SQL),
    (planning.supplier_lead_times, planning.SUPPLIER_LEAD_TIMES_SQL),
    (planning.recall_failed_lots, planning.RECALL_FAILED_LOTS_SQL),
    (planning.producible_quantity, planning.PRODUCIBLE_QUANTITY_SQL),
    (planning.allocate_materials, planning.ALLOCATE_MATERIALS_SQL),
    (planning.apply_stock_counts, planning.APPLY_STOCK_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_planning_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


def test_load_all_tables_accounts_for_every_row(spark, odd):
    con = duck(odd)
    got = {r.table_name: r for r in loads.load_all_tables(spark, odd).collect()}
    assert set(got) == set(loads.LOAD_ORDER)
    for table, r in got.items():
        assert r.rows_read == con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        if table in ("materials", "recipes"):
            assert r.accepted_rows + r.rejected_rows <= r.rows_read
        else:
            assert r.accepted_rows == len(con.sql(accepted_rows_sql(table)).fetchall()), table


def test_limiting_component(spark):
    recipes = [(1, 10, "2", "kg"), (1, 11, "3", "kg"), (2, 10, "1", "KG"), (3, 12, "0", "kg"), (4, 12, "1", "kg"), (5, 10, "3", "kg")]
    r = spark.createDataFrame([(p, c, Decimal(q), u) for p, c, q, u in recipes], "product_id long, component_id long, quantity decimal(10,3), unit_of_measure string")
    stock = [(10, "kg", Decimal(4)), (11, "kg", Decimal(6)), (12, "kg", Decimal(-1))]
    m = spark.createDataFrame(stock, "material_id long, unit_of_measure string, current_stock decimal(10,3)")
    got = {x.product_id: tuple(x)[1:] for x in producible(r, m).collect()}
    assert got == {
        1: (Decimal("2.000"), 10, 0), 2: (None, None, 1), 3: (None, None, 0), 4: (Decimal("0.000"), 12, 0), 5: (Decimal("1.333"), 10, 0),
    }
