"""Lazily built outcomes of all loads over one folder of raw tables.

Jobs that need accepted rows of several tables (a ledger needs stock rows,
batches, movements and lines) take them from one :class:`Tables` object, so
each table is validated once per plan and parents are shared by children.
Nothing runs until a DataFrame is acted on, except where a load must
materialize (numbering new movements, the category fixed point).
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import loads as L
from stockledger.operators.validate import COPIES, Validation, distinct_with_copies, validate
from stockledger.session import configure, ensure_checkpoint_dir, size_shuffles
from stockledger.sources.store import append_validated
from stockledger.sources.tables import SPECS, read_raw, stored_bytes


class Tables:
    """Raw tables of ``folder`` and their validations, built on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        size_shuffles(spark, stored_bytes(spark, folder))
        self.folder = folder
        self._raw: dict[str, DataFrame] = {}
        self._distinct: dict[str, DataFrame] = {}
        self._parents: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.folder, table)
        return self._raw[table]

    @cached_property
    def store(self) -> str:
        """This job's folder for stored tables, on the cluster's shared storage."""
        return f"{ensure_checkpoint_dir(self.spark).rstrip('/')}/loads/{uuid.uuid4().hex}"

    def parent(self, table: str) -> DataFrame:
        """Accepted rows of a parent table, as its children check references against them.

        Written once in a job and read back, so no child validates it again.
        """
        if table not in self._parents:
            accepted = self.validation(table).accepted
            path = f"{self.store}/parents/{table}"
            accepted.write.parquet(path)
            self._parents[table] = self.spark.read.schema(accepted.schema).parquet(path)
        return self._parents[table]

    def load(self, table: str) -> DataFrame:
        """Append accepted rows to the job's stored table, set the others aside, return the table."""
        validation = self.validation(table)
        path = f"{self.store}/tables/{table}"
        append_validated(validation, path, f"{self.store}/quarantine/{table}")
        stored = self.spark.read.schema(validation.accepted.schema).parquet(path)
        return self._parents.setdefault(table, stored)

    def set_aside(self, table: str) -> DataFrame:
        """Copy counts of the rows that :meth:`load` set aside."""
        return self.spark.read.schema(f"{COPIES} long").parquet(f"{self.store}/quarantine/{table}")

    def distinct(self, table: str) -> DataFrame:
        """Distinct raw rows of ``table`` (exact copies merged) with ``_copies``."""
        if table not in self._distinct:
            self._distinct[table] = distinct_with_copies(self.raw(table))
        return self._distinct[table]

    @cached_property
    def stock_rows(self) -> Validation:
        return L.validate_stock_rows(self.raw("stock_rows"))

    @cached_property
    def production_batches(self) -> Validation:
        return L.validate_production_batches(self.raw("production_batches"))

    @cached_property
    def warehouse_movements(self) -> L.MovementValidation:
        return L.validate_warehouse_movements(self.raw("warehouse_movements"), self.parent("production_batches"))

    @cached_property
    def invoices(self) -> Validation:
        return L.validate_invoices(self.raw("invoices"))

    @cached_property
    def invoice_lines(self) -> Validation:
        return L.validate_invoice_lines(
            self.raw("invoice_lines"), self.parent("invoices"), self.parent("production_batches")
        )

    @cached_property
    def categories(self) -> Validation:
        return L.validate_categories(self.raw("categories"))

    @cached_property
    def current_articles(self) -> DataFrame:
        return L.merge_versions(self.raw("articles")).drop("_copies")

    @cached_property
    def articles(self) -> Validation:
        return L.validate_articles(self.raw("articles"), self.parent("categories"))

    @cached_property
    def lots(self) -> Validation:
        return L.validate_lots(self.raw("lots"), self.parent("articles"))

    @cached_property
    def sites(self) -> Validation:
        return L.validate_sites(self.raw("sites"))

    @cached_property
    def storage_cells(self) -> Validation:
        return L.validate_storage_cells(self.raw("storage_cells"), self.parent("sites"))

    @cached_property
    def product_transactions(self) -> Validation:
        return L.validate_product_transactions(
            self.raw("product_transactions"), self.parent("lots"), self.parent("storage_cells")
        )

    @cached_property
    def shipments(self) -> Validation:
        return L.validate_shipments(self.raw("shipments"), self.parent("lots"), self.parent("sites"))

    @cached_property
    def materials(self) -> Validation:
        return validate(self.raw("materials"), SPECS["materials"])

    @cached_property
    def recipes(self) -> Validation:
        return validate(self.raw("recipes"), SPECS["recipes"])

    def validation(self, table: str) -> Validation:
        if table not in SPECS:
            raise KeyError(table)
        return getattr(self, table)
