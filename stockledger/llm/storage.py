"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.session import stored

__all__ = ["TEXTS_PER_BATCH", "keep_batches_small", "stored", "table"]

TEXTS_PER_BATCH = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep_batches_small() -> None:
    """Let texts reach Python in small batches.

    Spark's default of 10,000 rows a batch is made for numbers; as many long
    texts, with what is computed from them, would fill an executor.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
