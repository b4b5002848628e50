"""Sinks: validated appends with a quarantine, and a clustered transaction layout."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.ledger import timestamp_literal
from stockledger.operators.validate import COPIES, RULES, Validation, key_column
from stockledger.sources.tables import SPECS, TableSpec


class RejectedRows(Exception):
    """A strict load found rows that break rules; nothing was written."""


def append_validated(
    validation: Validation,
    table_path: str,
    quarantine_path: str | None = None,
    mode: str = "quarantine",
    loaded_at: Column | None = None,
) -> None:
    """Append accepted rows to ``table_path``.

    ``strict`` writes all or nothing, like one insert of all rows: if any row
    is rejected it raises :class:`RejectedRows` and writes nothing.
    ``quarantine`` appends the accepted rows and sets the rejected ones aside
    in ``quarantine_path`` with the names of the rules they break and their
    raw copy count.

    Keys hold across loads: a row whose key is stored with other content breaks
    ``primary_key``, one whose unique value is stored breaks ``unique``, and one that is
    stored already is not appended again.  New movements get ids above all stored ones.
    """
    if mode not in ("strict", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "quarantine" and quarantine_path is None:
        raise ValueError("quarantine mode needs a quarantine path")
    stamp = loaded_at if loaded_at is not None else F.localtimestamp()
    # Both writes below read the outcome; it is computed once.
    flagged = validation.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spark, rejected = flagged.sparkSession, validation.rejected
        if exists(spark, table_path):
            schema = flagged.select(*validation.columns).schema
            stored = spark.read.schema(schema).parquet(table_path)
            accepted, clashing = against_stored(validation.above(stored).accepted, stored, SPECS[validation.table])
            rejected = rejected.unionByName(clashing.withColumn(COPIES, F.lit(1).cast("long")))
        else:
            accepted = validation.accepted
        if mode == "strict":
            if not rejected.isEmpty():
                counts = {r.rule: r.n for r in rejected.select(F.explode(RULES).alias("rule"), COPIES).groupBy("rule").agg(F.sum(COPIES).alias("n")).collect()}
                raise RejectedRows(f"{validation.table}: rejected rows per rule {counts}")
        else:
            rejected.select(*validation.columns, RULES, COPIES, stamp.alias("loaded_at")).write.mode("append").parquet(
                quarantine_path
            )
        accepted.write.mode("append").parquet(table_path)
    finally:
        flagged.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def against_stored(rows: DataFrame, stored: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Rows that are new to the stored table, and rows that clash with it, with the rules they break.

    A stored key breaks ``primary_key`` and a unique value of another key ``unique``; GUID
    keys match in any case.  Rows equal to a stored one are a replayed load and
    appear in neither.
    """
    key = key_column(spec)
    keys = stored.select(key.alias("_key")).distinct()
    marked = rows.join(keys, key == F.col("_key"), "left")
    broken = [F.when(F.col("_key").isNotNull(), F.lit("primary_key"))]
    for i, columns in enumerate(spec.unique):
        names = {c: f"_u{i}_{c}" for c in columns}
        taken = stored.groupBy(*[F.col(c).alias(n) for c, n in names.items()]).agg(F.min(key).alias(f"_holder{i}"))
        marked = marked.join(taken, [F.col(c) == F.col(n) for c, n in names.items()], "left")
        broken.append(F.when(F.col(f"_holder{i}") != key, F.lit("unique")))
    marked = marked.select(*rows.columns, F.array_distinct(F.array_compact(F.array(*broken))).alias(RULES))
    same = stored.select(*[(key if c == spec.key else F.col(c)).alias(f"_s_{c}") for c in rows.columns])
    equal = [(key if c == spec.key else F.col(c)).eqNullSafe(F.col(f"_s_{c}")) for c in rows.columns]
    new = marked.filter(F.size(RULES) == 0).drop(RULES)
    return new, marked.filter(F.size(RULES) > 0).join(same, equal, "left_anti")


def with_transaction_calendar(transactions: DataFrame) -> DataFrame:
    """Add ``transaction_day`` (date) and ``transaction_month`` (first day of month)."""
    return transactions.withColumns(
        {
            "transaction_day": F.to_date("transaction_date"),
            "transaction_month": F.trunc("transaction_date", "month"),
        }
    )


def cluster_transactions(transactions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay transactions out by month, then lot and time.

    A range partition on (month, lot, time) keeps each task to a slice of one
    month, and splits a busy month or a hot lot across many tasks, so files
    are sorted by lot and time within a month folder and stay a bounded size.
    """
    df = with_transaction_calendar(transactions)
    keys = ["transaction_month", "batch_id", "transaction_date"]
    # Without a fixed count the session's partition setting applies and
    # adaptive execution may coalesce small ranges.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_clustered(transactions: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write clustered transactions with one folder per ``transaction_month``."""
    (
        cluster_transactions(transactions)
        .write.mode(mode)
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy("transaction_month")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def clustered_transactions_between(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Transactions with ``start <= transaction_date < end`` from a clustered store.

    The month and day predicates are implied by the time range; they let the
    scan prune month folders and skip row groups by their day statistics.
    """
    lo, hi = timestamp_literal(start), timestamp_literal(end)
    df = read_clustered(spark, path)
    return df.filter(
        (F.col("transaction_month") >= F.trunc(lo, "month"))
        & (F.col("transaction_month") <= F.trunc(hi, "month"))
        & (F.col("transaction_day") >= F.to_date(lo))
        & (F.col("transaction_day") <= F.to_date(hi))
        & (F.col("transaction_date") >= lo)
        & (F.col("transaction_date") < hi)
    )
