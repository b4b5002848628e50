"""Validation of each raw table, parents first.

Each function takes raw rows (and the *accepted* rows of the parents it
references) and returns a :class:`Validation`.  Children are checked against
accepted parents only, so a rejected parent also rejects the rows that point
at it, and quarantine never creates orphans.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import rules as R
from stockledger.operators.hierarchy import prune_orphans
from stockledger.operators.identity import assign_identity
from stockledger.operators.validate import COPIES, RULES, Validation, distinct_by_key, distinct_with_copies, validate
from stockledger.operators.versions import latest_versions
from stockledger.sources.tables import KNOWN_LOT_STATUS_IDS, SPECS


@dataclass
class LowerKeyValidation(Validation):
    """Accepted rows return the listed GUID columns in lower case."""

    lower: tuple[str, ...] = field(default=())

    @property
    def accepted(self) -> DataFrame:
        out = super().accepted
        for c in self.lower:
            out = out.withColumn(c, F.lower(c))
        return out


def validate_stock_rows(raw: DataFrame) -> Validation:
    return validate(raw, SPECS["stock_rows"])


def validate_production_batches(raw: DataFrame) -> Validation:
    return validate(raw, SPECS["production_batches"])


def validate_invoices(raw: DataFrame) -> Validation:
    return validate(raw, SPECS["invoices"])


def validate_invoice_lines(raw: DataFrame, invoices: DataFrame, batches: DataFrame) -> Validation:
    return validate(
        raw,
        SPECS["invoice_lines"],
        parents={"invoices": invoices, "production_batches": batches},
    )


MOVEMENT_ORDER = ("movement_date", "batch_id", "quantity", "movement_type", "reason", "employee_id")


@dataclass
class MovementValidation(Validation):
    """Movements: rows with an id are checked as usual; rows without one are new.

    New rows are validated one by one (copies included) and numbered above the
    largest id already present in the raw table, in ``MOVEMENT_ORDER``.
    """

    new_rows: Validation | None = None
    base_id: object = None

    def above(self, stored: DataFrame) -> MovementValidation:
        highest = stored.agg(F.max("movement_id")).first()[0] or 0
        return replace(self, base_id=F.greatest(self.base_id, F.lit(highest).cast("long")))

    @cached_property
    def numbered_new(self) -> DataFrame:
        accepted_new = self.new_rows.flagged.filter(F.size(RULES) == 0).select(*self.columns)
        order = [F.col(c).asc_nulls_first() for c in MOVEMENT_ORDER]
        numbered = assign_identity(accepted_new.drop("movement_id"), order, self.base_id, "movement_id")
        return numbered.select(*self.columns)

    @property
    def accepted(self) -> DataFrame:
        known = self.flagged.filter(
            (F.size(RULES) == 0) & F.col("movement_id").isNotNull()
        ).select(*self.columns)
        return known.unionByName(self.numbered_new)

    @property
    def accepted_unnumbered(self) -> DataFrame:
        """Accepted rows with new rows still lacking an id, for jobs that never read it."""
        return self.flagged.filter(F.size(RULES) == 0).select(*self.columns)


def validate_warehouse_movements(raw: DataFrame, batches: DataFrame) -> MovementValidation:
    spec = SPECS["warehouse_movements"]
    raw = raw.select(*spec.column_names)
    parents = {"production_batches": batches}
    old = raw.filter(F.col("movement_id").isNotNull())
    known = validate(old, spec, parents, distinct_rows=distinct_by_key(old, spec))
    new = raw.filter(F.col("movement_id").isNull())
    new_rows = validate(
        new, spec, parents, distinct_rows=new.withColumn(COPIES, F.lit(1).cast("long")), check_key=False
    )
    base = F.coalesce(raw.select(F.max("movement_id")).scalar(), F.lit(0).cast("long"))
    return MovementValidation(
        spec.name,
        spec.column_names,
        known.flagged.unionByName(new_rows.flagged),
        new_rows=new_rows,
        base_id=base,
    )


def validate_categories(raw: DataFrame) -> Validation:
    """Row, unique and key rules, then parents to a fixed point.

    A category whose parent is not an accepted category is rejected, and so is
    its whole subtree.  Self-parents and cycles pass if nothing else rejects
    them.  The tree is a small dimension; each level of the fixed point is one
    join.
    """
    spec = SPECS["categories"]
    first = validate(raw, spec)
    candidates = first.flagged.filter(F.size(RULES) == 0).select(*spec.column_names)
    kept = prune_orphans(candidates, "category_id", "parent_category_id")
    kept_ids = kept.select(F.col("category_id").alias("_kept"), F.lit(True).alias("_ok"))
    flagged = (
        first.flagged.join(kept_ids, F.col("parent_category_id") == F.col("_kept"), "left")
        .withColumn(
            RULES,
            F.when(
                F.col("parent_category_id").isNotNull() & F.col("_ok").isNull(),
                F.array_union(F.col(RULES), F.array(F.lit("foreign_key"))),
            ).otherwise(F.col(RULES)),
        )
        .drop("_kept", "_ok")
    )
    return Validation(spec.name, spec.column_names, flagged)


def merge_versions(raw: DataFrame) -> DataFrame:
    """Current article per product (latest ``modified_at``), with its copy count."""
    spec = SPECS["articles"]
    distinct = distinct_with_copies(raw.select(*spec.column_names))
    return latest_versions(distinct, "product_id", "modified_at", ("article_number", "product_name"))


def validate_articles(raw: DataFrame, categories: DataFrame) -> Validation:
    spec = SPECS["articles"]
    extra = [
        ("pattern", R.bad_article_number(F.col("article_number"))),
        ("range", R.outside(F.col("warranty_months"), 12, 120)),
    ]
    return validate(
        raw,
        spec,
        parents={"categories": categories},
        extra_rules=extra,
        distinct_rows=merge_versions(raw),
    )


def validate_lots(raw: DataFrame, articles: DataFrame) -> Validation:
    spec = SPECS["lots"]
    status = F.col("status_id")
    extra = [
        ("pattern", R.bad_batch_number(F.col("batch_number"))),
        ("range", R.not_positive(F.col("quantity"))),
        ("foreign_key", status.isNotNull() & ~status.isin(list(KNOWN_LOT_STATUS_IDS))),
    ]
    v = validate(raw, spec, parents={"articles": articles}, extra_rules=extra)
    return v


def validate_sites(raw: DataFrame) -> Validation:
    extra = [("check", R.over_capacity(F.col("current_occupancy"), F.col("capacity")))]
    return validate(raw, SPECS["sites"], extra_rules=extra)


def validate_storage_cells(raw: DataFrame, sites: DataFrame) -> Validation:
    return validate(raw, SPECS["storage_cells"], parents={"sites": sites})


def validate_product_transactions(raw: DataFrame, lots: DataFrame, cells: DataFrame) -> Validation:
    spec = SPECS["product_transactions"]
    v = validate(raw, spec, parents={"lots": lots, "storage_cells": cells})
    return LowerKeyValidation(v.table, v.columns, v.flagged, lower=("batch_id",))


def validate_shipments(raw: DataFrame, lots: DataFrame, sites: DataFrame) -> Validation:
    spec = SPECS["shipments"]
    extra = [
        (
            "check",
            R.delivery_dates_fail(
                F.col("shipment_date"), F.col("expected_delivery_date"), F.col("actual_delivery_date")
            ),
        )
    ]
    v = validate(raw, spec, parents={"lots": lots, "sites": sites}, extra_rules=extra)
    return LowerKeyValidation(v.table, v.columns, v.flagged, lower=("batch_id",))
