"""Repeatable keys derived from natural identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.guids import md5_guid
from stockledger.plans.context import Tables


def seeded_lot_guids(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable GUID per distinct lot batch number: its MD5, grouped 8-4-4-4-12.

    Reloads that derive keys this way give every lot the same key each time.
    """
    numbers = Tables(spark, folder).raw("lots").select("batch_number").filter(F.col("batch_number").isNotNull())
    return numbers.distinct().select("batch_number", md5_guid(F.col("batch_number")).alias("guid"))


# Reference SQL (DuckDB) for the job above.
SEEDED_LOT_GUIDS_SQL = """
SELECT batch_number,
       concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))
         AS guid
FROM (SELECT DISTINCT batch_number, md5(batch_number) AS h FROM lots WHERE batch_number IS NOT NULL) x
"""
