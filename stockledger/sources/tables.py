"""Declared schemas and rules of the twelve raw record tables.

Each table has one :class:`TableSpec`: its columns and Spark types, the columns
that must be filled, bounded text lengths, label lists, its primary key (always
the first column), unique keys and foreign keys.  The validation operators, the
load jobs and the rule reports are all driven by these specs, so a rule is
declared once.

Two models share no keys:

* production: ``stock_rows``, ``production_batches``, ``warehouse_movements``,
  ``invoices``, ``invoice_lines``;
* logistics: ``categories``, ``articles``, ``lots``, ``sites``, ``storage_cells``,
  ``product_transactions``, ``shipments``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labels stored as declared (some in Russian), in declared order.
# Batch status: in progress (the default), completed, rejected.
BATCH_STATUSES = ("В процессе", "Завершено", "Забраковано")
# Warehouse movement type: receipt (the implicit default), write-off, adjustment.
MOVEMENT_TYPES = ("Поступление", "Списание", "Корректировка")
# Invoice status: placed (the default), paid, shipped, cancelled.
SALE_STATUSES = ("Оформлен", "Оплачен", "Отгружен", "Отменен")
# Lot transaction type: receipt, transfer, shipment, write-off.
TRANSACTION_TYPES = ("Поступление", "Перемещение", "Отгрузка", "Списание")
TEMPERATURE_ZONES = ("Ambient", "Cool", "Frozen")
CELL_ZONES = ("A", "B", "C")
SHIPMENT_STATUSES = ("Preparing", "In Transit", "Delivered", "Cancelled")

RECEIPT, WRITE_OFF, ADJUSTMENT = MOVEMENT_TYPES
TX_RECEIPT, TX_TRANSFER, TX_SHIPMENT, TX_WRITE_OFF = TRANSACTION_TYPES
SHIPMENT_DELIVERED, SHIPMENT_CANCELLED = SHIPMENT_STATUSES[2], SHIPMENT_STATUSES[3]

# Known logistics batch status ids.
KNOWN_LOT_STATUS_IDS = (1, 2, 3, 4, 5)

RULES = (
    "not_null",
    "length",
    "enum",
    "in_list",
    "pattern",
    "range",
    "check",
    "primary_key",
    "unique",
    "foreign_key",
)

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
QTY = T.DecimalType(10, 3)
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the child references ``parent_key`` of ``parent``."""

    column: str
    parent: str
    parent_key: str
    case_insensitive: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    model: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    # Bounded text columns checked when loading, and all declared bounds.
    lengths: dict[str, int] = field(default_factory=dict)
    declared_lengths: dict[str, int] = field(default_factory=dict)
    # Production enums (ordinal matters) and logistics allowed lists.
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    in_lists: dict[str, tuple[str, ...]] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # The primary key is text holding a GUID, compared case-insensitively.
    guid_key: bool = False
    # A NULL primary key marks a new row that the store numbers itself.
    null_key_is_new: bool = False

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def not_null_columns(self) -> tuple[str, ...]:
        """Required columns, with the key first unless NULL means a new row."""
        if self.null_key_is_new or self.key in self.required:
            return self.required
        return (self.key,) + self.required


_PB = ForeignKey("batch_id", "production_batches", "batch_id")

SPECS: dict[str, TableSpec] = {
    "stock_rows": TableSpec(
        "stock_rows",
        "production",
        (
            ("warehouse_id", BIGINT),
            ("product_id", BIGINT),
            ("quantity", QTY),
            ("last_updated", TS),
        ),
        required=("product_id", "quantity"),
    ),
    "production_batches": TableSpec(
        "production_batches",
        "production",
        (
            ("batch_id", BIGINT),
            ("product_id", BIGINT),
            ("batch_number", STRING),
            ("production_date", DATE),
            ("expiry_date", DATE),
            ("quantity_produced", QTY),
            ("production_cost", MONEY),
            ("status", STRING),
            ("notes", STRING),
        ),
        required=("product_id", "batch_number", "production_date", "quantity_produced"),
        lengths={"batch_number": 50},
        declared_lengths={"batch_number": 50},
        enums={"status": BATCH_STATUSES},
    ),
    "warehouse_movements": TableSpec(
        "warehouse_movements",
        "production",
        (
            ("movement_id", BIGINT),
            ("batch_id", BIGINT),
            ("movement_date", TS),
            ("quantity", QTY),
            ("movement_type", STRING),
            ("reason", STRING),
            ("employee_id", BIGINT),
        ),
        required=("batch_id", "quantity", "movement_type"),
        lengths={"reason": 255},
        declared_lengths={"reason": 255},
        enums={"movement_type": MOVEMENT_TYPES},
        foreign_keys=(_PB,),
        null_key_is_new=True,
    ),
    "invoices": TableSpec(
        "invoices",
        "production",
        (
            ("sale_id", BIGINT),
            ("sale_date", TS),
            ("customer_id", BIGINT),
            ("invoice_number", STRING),
            ("total_amount", TOTAL),
            ("status", STRING),
        ),
        lengths={"invoice_number": 50},
        declared_lengths={"invoice_number": 50},
        enums={"status": SALE_STATUSES},
    ),
    "invoice_lines": TableSpec(
        "invoice_lines",
        "production",
        (
            ("sale_item_id", BIGINT),
            ("sale_id", BIGINT),
            ("product_id", BIGINT),
            ("batch_id", BIGINT),
            ("quantity", QTY),
            ("unit_price", MONEY),
            ("total_price", MONEY),
        ),
        required=("sale_id", "product_id", "quantity", "unit_price", "total_price"),
        foreign_keys=(ForeignKey("sale_id", "invoices", "sale_id"), _PB),
    ),
    "categories": TableSpec(
        "categories",
        "logistics",
        (
            ("category_id", BIGINT),
            ("category_name", STRING),
            ("category_code", STRING),
            ("description", STRING),
            ("parent_category_id", BIGINT),
        ),
        required=("category_name", "category_code"),
        lengths={"category_name": 100, "category_code": 10, "description": 500},
        declared_lengths={"category_name": 100, "category_code": 10, "description": 500},
        unique=(("category_code",),),
        foreign_keys=(ForeignKey("parent_category_id", "categories", "category_id"),),
    ),
    "articles": TableSpec(
        "articles",
        "logistics",
        (
            ("product_id", BIGINT),
            ("article_number", STRING),
            ("product_name", STRING),
            ("product_category_id", BIGINT),
            ("technical_parameters", STRING),
            ("production_norm", MONEY),
            ("measurement_unit_id", BIGINT),
            ("warranty_months", INT),
            ("is_active", BOOL),
            ("created_at", TS),
            ("modified_at", TS),
        ),
        required=(
            "article_number",
            "product_name",
            "product_category_id",
            "technical_parameters",
            "measurement_unit_id",
            "warranty_months",
            "is_active",
            "created_at",
        ),
        lengths={"article_number": 20, "product_name": 100},
        declared_lengths={"article_number": 20, "product_name": 100},
        unique=(("article_number",),),
        foreign_keys=(ForeignKey("product_category_id", "categories", "category_id"),),
    ),
    "lots": TableSpec(
        "lots",
        "logistics",
        (
            ("batch_id", STRING),
            ("product_id", BIGINT),
            ("batch_number", STRING),
            ("production_line_id", BIGINT),
            ("quantity", INT),
            ("creation_date", TS),
            ("expiration_date", TS),
            ("status_id", BIGINT),
            ("quality_check", BOOL),
            ("test_results", STRING),
            ("responsible_employee_id", BIGINT),
        ),
        required=("product_id", "batch_number", "quantity", "creation_date", "status_id"),
        declared_lengths={"batch_number": 20},
        unique=(("batch_number",),),
        foreign_keys=(ForeignKey("product_id", "articles", "product_id"),),
        guid_key=True,
    ),
    "sites": TableSpec(
        "sites",
        "logistics",
        (
            ("warehouse_id", BIGINT),
            ("code", STRING),
            ("name", STRING),
            ("warehouse_type_id", BIGINT),
            ("location", STRING),
            ("capacity", INT),
            ("current_occupancy", INT),
            ("temperature_zone", STRING),
            ("is_active", BOOL),
            ("manager_id", BIGINT),
        ),
        required=("code", "name", "warehouse_type_id", "capacity", "current_occupancy", "is_active"),
        lengths={"code": 10, "name": 50, "location": 255, "temperature_zone": 20},
        declared_lengths={"code": 10, "name": 50, "location": 255, "temperature_zone": 20},
        in_lists={"temperature_zone": TEMPERATURE_ZONES},
        unique=(("code",),),
    ),
    "storage_cells": TableSpec(
        "storage_cells",
        "logistics",
        (
            ("cell_id", BIGINT),
            ("warehouse_id", BIGINT),
            ("cell_code", STRING),
            ("zone", STRING),
            ("max_weight", MONEY),
            ("dimensions", STRING),
        ),
        required=("warehouse_id", "cell_code"),
        lengths={"cell_code": 20, "zone": 1, "dimensions": 50},
        declared_lengths={"cell_code": 20, "zone": 1, "dimensions": 50},
        in_lists={"zone": CELL_ZONES},
        unique=(("warehouse_id", "cell_code"),),
        foreign_keys=(ForeignKey("warehouse_id", "sites", "warehouse_id"),),
    ),
    "product_transactions": TableSpec(
        "product_transactions",
        "logistics",
        (
            ("transaction_id", BIGINT),
            ("transaction_type", STRING),
            ("batch_id", STRING),
            ("from_cell_id", BIGINT),
            ("to_cell_id", BIGINT),
            ("quantity", INT),
            ("transaction_date", TS),
            ("employee_id", BIGINT),
            ("document_number", STRING),
            ("reason", STRING),
        ),
        required=("transaction_type", "batch_id", "quantity", "transaction_date", "employee_id"),
        lengths={"document_number": 50, "reason": 255},
        declared_lengths={"transaction_type": 20, "document_number": 50, "reason": 255},
        in_lists={"transaction_type": TRANSACTION_TYPES},
        foreign_keys=(
            ForeignKey("batch_id", "lots", "batch_id", case_insensitive=True),
            ForeignKey("from_cell_id", "storage_cells", "cell_id"),
            ForeignKey("to_cell_id", "storage_cells", "cell_id"),
        ),
    ),
    "shipments": TableSpec(
        "shipments",
        "logistics",
        (
            ("shipment_id", STRING),
            ("batch_id", STRING),
            ("from_warehouse_id", BIGINT),
            ("to_customer_id", BIGINT),
            ("shipment_date", TS),
            ("expected_delivery_date", TS),
            ("actual_delivery_date", TS),
            ("status", STRING),
            ("transport_details", STRING),
            ("invoice_number", STRING),
        ),
        required=("batch_id", "from_warehouse_id", "shipment_date", "status"),
        lengths={"status": 20, "transport_details": 200, "invoice_number": 50},
        declared_lengths={"status": 20, "transport_details": 200, "invoice_number": 50},
        in_lists={"status": SHIPMENT_STATUSES},
        foreign_keys=(
            ForeignKey("batch_id", "lots", "batch_id", case_insensitive=True),
            ForeignKey("from_warehouse_id", "sites", "warehouse_id"),
        ),
        guid_key=True,
    ),
}

# Tables of the two models, which the quality reports cover.
TABLE_ORDER = tuple(SPECS)

SPECS |= {
    "materials": TableSpec(
        name="materials",
        model="production",
        columns=(
            ("material_id", BIGINT),
            ("material_name", STRING),
            ("unit_of_measure", STRING),
            ("current_stock", QTY),
        ),
        required=("material_name", "unit_of_measure"),
        lengths={"material_name": 100, "unit_of_measure": 20},
    ),
    "recipes": TableSpec(
        name="recipes",
        model="production",
        columns=(
            ("recipe_id", BIGINT),
            ("product_id", BIGINT),
            ("component_id", BIGINT),
            ("quantity", QTY),
            ("unit_of_measure", STRING),
            ("notes", STRING),
        ),
        required=("product_id", "component_id", "quantity", "unit_of_measure"),
        lengths={"unit_of_measure": 20},
    ),
}


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table from ``{folder}/{table}.parquet`` in its declared schema.

    Columns are selected and cast to the declared types, so a file with extra
    columns or wider types still yields the declared shape; the cast is ANSI,
    so a value that does not fit fails the read instead of turning NULL.
    """
    spec = SPECS[table]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    present = set(df.columns)
    missing = [c for c in spec.column_names if c not in present]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[df[c].cast(t).alias(c) for c, t in spec.columns])


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Size of the raw tables under ``folder``; absent ones count nothing."""
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet") for table in SPECS]
    fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(path).getLength() for path in paths if fs.exists(path))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, folder, t) for t in tables}


def load_typed(raw: DataFrame, table: str) -> DataFrame:
    """Cast raw rows to the declared schema, flagging values that do not fit.

    Each column is cast with ``try_cast``; ``type_errors`` lists the columns
    whose non-NULL input became NULL (a value of the wrong shape, or out of
    range for a decimal).  Absent columns come back NULL and are not errors.
    """
    spec = SPECS[table]
    present = set(raw.columns)
    cast_cols = []
    errors = []
    for c, t in spec.columns:
        if c in present:
            typed = F.col(c).try_cast(t)
            cast_cols.append(typed.alias(c))
            errors.append(F.when(F.col(c).isNotNull() & typed.isNull(), F.lit(c)))
        else:
            cast_cols.append(F.lit(None).cast(t).alias(c))
    err = F.array_compact(F.array(*errors)) if errors else F.array().cast("array<string>")
    return raw.select(*cast_cols, err.alias("type_errors"))
