"""Single-rule checks as DataFrame operators.

Each returns the rows of ``df`` that break the rule with a ``rule`` column
naming it, so checks can be run one at a time on any DataFrame in a table's
declared shape (a load runs them all at once through
:func:`stockledger.operators.validate.validate`).  A declared check rejects
only FALSE: NULL passes.  Key checks work on distinct rows and can also test
incoming rows against keys already stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import rules as R
from stockledger.operators.validate import distinct_with_copies, key_column
from stockledger.sources.tables import SPECS, ForeignKey


def _violations(df: DataFrame, cond: Column, rule: str) -> DataFrame:
    return df.filter(F.coalesce(cond, F.lit(False))).withColumn("rule", F.lit(rule))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def check_not_null(df: DataFrame, table: str) -> DataFrame:
    """Rows leaving a required column NULL."""
    cols = SPECS[table].not_null_columns
    return _violations(df, _any([F.col(c).isNull() for c in cols]), "not_null")


def check_length(df: DataFrame, table: str) -> DataFrame:
    """Rows with a bounded text longer than declared (code points, trailing spaces not counted)."""
    bounds = SPECS[table].declared_lengths
    return _violations(df, _any([R.too_long(F.col(c), n) for c, n in bounds.items()]), "length")


def check_enum(df: DataFrame, table: str) -> DataFrame:
    """Rows whose enum column holds no declared label; ``ordinal`` columns give label positions."""
    enums = SPECS[table].enums
    out = _violations(df, _any([R.not_in_list(F.col(c), v) for c, v in enums.items()]), "enum")
    return out.withColumns({f"{c}_ordinal": R.label_ordinal(F.col(c), v) for c, v in enums.items()})


def check_in_list(df: DataFrame, table: str) -> DataFrame:
    """Rows whose listed column holds a value outside its allowed list."""
    lists = SPECS[table].in_lists
    return _violations(df, _any([R.not_in_list(F.col(c), v) for c, v in lists.items()]), "in_list")


def check_article_number(products: DataFrame) -> DataFrame:
    return _violations(products, R.bad_article_number(F.col("article_number")), "pattern")


def check_batch_number(batches: DataFrame) -> DataFrame:
    return _violations(batches, R.bad_batch_number(F.col("batch_number")), "pattern")


def check_warranty(products: DataFrame) -> DataFrame:
    return _violations(products, R.outside(F.col("warranty_months"), 12, 120), "range")


def check_batch_quantity(batches: DataFrame) -> DataFrame:
    return _violations(batches, R.not_positive(F.col("quantity")), "range")


def check_capacity(warehouses: DataFrame) -> DataFrame:
    return _violations(warehouses, R.over_capacity(F.col("current_occupancy"), F.col("capacity")), "check")


def check_delivery_dates(shipments: DataFrame) -> DataFrame:
    cond = R.delivery_dates_fail(
        F.col("shipment_date"), F.col("expected_delivery_date"), F.col("actual_delivery_date")
    )
    return _violations(shipments, cond, "check")


def _stored_hits(df: DataFrame, key: Column, existing: DataFrame | None, existing_key: Column) -> DataFrame:
    """``df`` with ``_stored`` true where its key is already among ``existing`` keys."""
    if existing is None:
        return df.withColumn("_stored", F.lit(False))
    stored = existing.select(existing_key.alias("_sk")).distinct()
    return df.join(stored, key == F.col("_sk"), "left").withColumn("_stored", F.col("_sk").isNotNull()).drop("_sk")


def check_primary_key(df: DataFrame, table: str, existing: DataFrame | None = None) -> DataFrame:
    """Distinct rows with a NULL key, a key shared by differing rows, or a key already stored.

    Exact copies are merged first (``_copies`` counts them); a replay is not a clash.
    """
    spec = SPECS[table]
    d = distinct_with_copies(df.select(*spec.column_names))
    key = key_column(spec)
    clashes = d.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    flagged = d.join(clashes.select("_k"), key == F.col("_k"), "left")
    flagged = _stored_hits(flagged, key, existing, key_column(spec) if existing is not None else None)
    cond = (F.col(spec.key).isNull() & F.lit(not spec.null_key_is_new)) | F.col("_k").isNotNull() | F.col("_stored")
    return _violations(flagged, cond, "primary_key").drop("_k", "_stored")


def check_unique(
    df: DataFrame, table: str, existing: DataFrame | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Distinct rows whose non-NULL unique value repeats, here or among stored rows."""
    spec = SPECS[table]
    cols = list(columns or spec.unique[0])
    d = distinct_with_copies(df.select(*spec.column_names))
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    pool = d.select(*cols)
    if existing is not None:
        pool = pool.unionAll(existing.select(*cols))
    repeats = (
        pool.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_u_{c}") for c in cols])
    )
    cond = reduce(lambda a, b: a & b, [d[c] == repeats[f"_u_{c}"] for c in cols])
    joined = d.join(repeats, cond, "left")
    out = _violations(joined, F.col(f"_u_{cols[0]}").isNotNull(), "unique")
    return out.drop(*[f"_u_{c}" for c in cols])


def check_foreign_key(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference has no row among the given parents (left anti join)."""
    spec = SPECS[table]
    frames = []
    for fk in spec.foreign_keys:
        if fk.parent not in parents:
            continue
        frames.append(_orphans(df, fk, parents[fk.parent]).withColumn("rule", F.lit("foreign_key")))
    if not frames:
        return df.limit(0).withColumn("rule", F.lit("foreign_key"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _orphans(df: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    norm = F.lower if fk.case_insensitive else (lambda c: c)
    keys = parent.select(norm(F.col(fk.parent_key)).alias("_p")).distinct()
    return df.filter(F.col(fk.column).isNotNull()).join(keys, norm(F.col(fk.column)) == F.col("_p"), "left_anti")
