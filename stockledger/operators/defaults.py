"""Declared defaults: fill columns a client left out of its rows.

A default fills an *omitted* column only; an explicit NULL stays NULL.  So
the operator looks at which declared columns the incoming DataFrame lacks and
adds exactly those, as constants, the posting clock, or new GUIDs.

New GUIDs are random and written once.  With a key table, a rerun over the same
rows gives them the keys they got before; without one, the result is
checkpointed so that every later read of it sees the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.guids import md5_guid, random_guid
from stockledger.operators.validate import COPIES, distinct_with_copies
from stockledger.session import checkpoint
from stockledger.sources.store import exists
from stockledger.sources.tables import BATCH_STATUSES, MOVEMENT_TYPES, SALE_STATUSES, SPECS

NOW = "now"
NEW_GUID = "new_guid"

# Declared defaults per table: a constant, NOW (the posting clock) or NEW_GUID.
# An omitted NOT NULL enum takes its first label, so a movement defaults to a receipt.
DEFAULTS: dict[str, dict[str, object]] = {
    "stock_rows": {"quantity": 0, "last_updated": NOW},
    "production_batches": {"status": BATCH_STATUSES[0]},
    "warehouse_movements": {"movement_date": NOW, "movement_type": MOVEMENT_TYPES[0]},
    "invoices": {"sale_date": NOW, "status": SALE_STATUSES[0]},
    "articles": {"warranty_months": 24, "is_active": True, "created_at": NOW},
    "lots": {"batch_id": NEW_GUID, "creation_date": NOW, "quality_check": False},
    "sites": {"current_occupancy": 0, "is_active": True},
    "product_transactions": {"transaction_date": NOW},
    "shipments": {"shipment_id": NEW_GUID, "shipment_date": NOW},
}


def lasting_guids(df: DataFrame, column: str, keys_path: str) -> DataFrame:
    """Give each row of ``df`` a random GUID that later runs over the same rows find again.

    A row is known by the digest of its values and the number of its copy.  Keys
    of rows not seen before are appended to the table at ``keys_path``; copies are
    counted before they are numbered, so a row sent any number of times is one
    row in the shuffle.  One run at a time may write to a key table.
    """
    spark = df.sparkSession
    digest = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns])), 256)
    counted = distinct_with_copies(df).withColumn("_row", digest)
    rows = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES)))).drop(COPIES)
    schema = "_row string, _copy long, _guid string"
    new = rows.select("_row", "_copy")
    if exists(spark, keys_path):
        new = new.join(spark.read.schema(schema).parquet(keys_path), ["_row", "_copy"], "left_anti")
    new.withColumn("_guid", random_guid()).write.mode("append").parquet(keys_path)
    keys = spark.read.schema(schema).parquet(keys_path)
    return rows.join(keys, ["_row", "_copy"]).select(F.col("_guid").alias(column), *df.columns)


def fill_defaults(df: DataFrame, table: str, now: Column, keys_path: str | None = None) -> DataFrame:
    """Add every omitted column that has a declared default; keep the declared order.

    Columns without a default that are omitted come back NULL.  New GUIDs are kept
    in the key table at ``keys_path`` and found again by a rerun; without a path, the
    result is checkpointed so that they are generated once.
    """
    spec = SPECS[table]
    types = dict(spec.columns)
    present = set(df.columns)
    added: dict[str, Column] = {}
    made_guid = False
    sent = df
    for col, default in DEFAULTS.get(table, {}).items():
        if col in present:
            continue
        if default == NOW:
            added[col] = now.cast(types[col])
        elif default == NEW_GUID and keys_path:
            df = lasting_guids(df, col, keys_path)
        elif default == NEW_GUID:
            added[col] = random_guid()
            made_guid = True
        else:
            added[col] = F.lit(default).cast(types[col])
    out = df.withColumns(added) if added else df
    out = out.select(
        *[F.col(c) if c in out.columns else F.lit(None).cast(t).alias(c) for c, t in spec.columns],
        *[c for c in sent.columns if c not in types],
    )
    return checkpoint(out) if made_guid else out


def fill_timestamps(df: DataFrame, table: str, now: Column) -> DataFrame:
    """Fill only the omitted clock columns of ``table`` with ``now``."""
    spec = SPECS[table]
    types = dict(spec.columns)
    clocks = {c: now.cast(types[c]) for c, d in DEFAULTS.get(table, {}).items() if d == NOW and c not in df.columns}
    return df.withColumns(clocks) if clocks else df


def assign_uuid(df: DataFrame, column: str, seed_cols: list[str] | None = None) -> DataFrame:
    """Give ``column`` a GUID: MD5-derived from ``seed_cols`` (repeatable), else a new random one.

    Random GUIDs are materialized (checkpointed) so they are generated once.
    """
    if seed_cols:
        seed = F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in seed_cols])
        return df.withColumn(column, md5_guid(seed))
    return checkpoint(df.withColumn(column, random_guid()))
