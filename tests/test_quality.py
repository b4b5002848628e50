"""Data-quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from stockledger.plans import quality as Q
from tests.conftest import assert_same_rows, duck

JOBS = [
    (Q.primary_key_violations, Q.PRIMARY_KEY_VIOLATIONS_SQL),
    (Q.unique_key_violations, Q.UNIQUE_KEY_VIOLATIONS_SQL),
    (Q.foreign_key_orphans, Q.FOREIGN_KEY_ORPHANS_SQL),
    (Q.restrict_delete, Q.RESTRICT_DELETE_SQL),
    (Q.duplicate_rows_report, Q.DUPLICATE_ROWS_REPORT_SQL),
    (Q.not_null_violations, Q.NOT_NULL_VIOLATIONS_SQL),
    (Q.length_violations, Q.LENGTH_VIOLATIONS_SQL),
    (Q.enum_violations, Q.ENUM_VIOLATIONS_SQL),
    (Q.in_list_violations, Q.IN_LIST_VIOLATIONS_SQL),
    (Q.article_number_violations, Q.ARTICLE_NUMBER_VIOLATIONS_SQL),
    (Q.batch_number_violations, Q.BATCH_NUMBER_VIOLATIONS_SQL),
    (Q.warranty_violations, Q.WARRANTY_VIOLATIONS_SQL),
    (Q.lot_quantity_violations, Q.LOT_QUANTITY_VIOLATIONS_SQL),
    (Q.capacity_violations, Q.CAPACITY_VIOLATIONS_SQL),
    (Q.delivery_date_violations, Q.DELIVERY_DATE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall(), job.__name__)


def test_rejected_rows_report_counts_match_the_loads(spark, sf001):
    """Every raw row is accepted (as itself or as a copy) or counted under a rule."""
    from pyspark.sql import functions as F

    from stockledger.plans.context import Tables

    t = Tables(spark, sf001)
    report = {(r.table_name, r.rule): r.rows for r in Q.rejected_rows_report(spark, sf001).collect()}
    from stockledger.sources.tables import RULES

    assert report and all(rule in RULES for _, rule in report)
    for table in ("stock_rows", "invoices", "sites"):
        v = t.validation(table)
        rejected_raw = v.flagged.filter(F.size("rules") > 0).agg(F.sum("_copies")).first()[0] or 0
        per_rule = sum(n for (tb, _), n in report.items() if tb == table)
        assert per_rule >= rejected_raw


def _rule_sql(table: str) -> dict[str, str]:
    """Predicates (DuckDB) of the row-level load rules of one table."""
    from stockledger.sources.tables import SPECS

    spec = SPECS[table]

    def q(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"

    out = {"not_null": " OR ".join(f"{c} IS NULL" for c in spec.not_null_columns)}
    if spec.lengths:
        out["length"] = " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in spec.lengths.items())
    if spec.enums:
        out["enum"] = " OR ".join(
            f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(q(v) for v in labels)}))" for c, labels in spec.enums.items()
        )
    if spec.in_lists:
        out["in_list"] = " OR ".join(
            f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(q(v) for v in labels)}))"
            for c, labels in spec.in_lists.items()
        )
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejected_row_rule_counts_match_raw_counts(spark, request, which):
    from stockledger.sources.tables import TABLE_ORDER

    folder = request.getfixturevalue(which)
    report = {(r.table_name, r.rule): r.rows for r in Q.rejected_rows_report(spark, folder).collect()}
    con = duck(folder)
    for table in TABLE_ORDER:
        if table == "articles":
            continue
        for rule, predicate in _rule_sql(table).items():
            want = con.sql(f"SELECT count(*) FROM {table} WHERE coalesce({predicate}, FALSE)").fetchall()[0][0]
            assert report.get((table, rule), 0) == want, (table, rule)
