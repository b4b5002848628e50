"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words from its weight.  A document's
expected number of copies is its source's target over its source's size.  The
running sum of expected copies, shifted by one offset per source, crosses some
whole numbers on each document; it is taken once per crossing.  Documents run
in order of size, so what a source yields differs from its target by about one
large document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.storage import stored, table

WEIGHTS = (5.0, 2.0, 1.0)  # by rank of the source's name, repeating
SHARE = 1.5  # size of the mix over the size of all sources
MOST_COPIES = 2.0  # a source's target over its size, and copies of a document
_ROW_BITS = 33  # monotonically_increasing_id() counts a partition's rows in these


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(
    sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST_COPIES
) -> list[float]:
    """Split ``share`` of all sizes by weight; no target exceeds ``most`` times its size.

    What a capped source leaves goes to the others by weight, until none is above.
    """
    found = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            found[i] = most * sizes[i] if full else left * weights[i] / total
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    The list of sources, one row each whatever the corpus holds, passes the
    driver.  Sources rank by code point, NULL last; weights repeat.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    by_rank = [weights[i % len(weights)] for i in range(len(rows))]
    found = targets([r.n for r in rows], by_rank)
    return sized.sparkSession.createDataFrame(
        [(r.source, r.n, t) for r, t in zip(rows, found)], "source string, source_size long, target double"
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Needs ``doc_id``, ``source`` and ``text`` or a ready ``size``; other columns
    are kept, and columns of the four names are replaced.  An empty document
    has size 0; a source of size 0 yields no copies.  Equal input and seed give
    equal copies.
    """
    sized = docs if "size" in docs.columns and "text" not in docs.columns else docs.withColumn("size", word_count(F.col("text")))
    sized = sized.drop("source_size", "target", "copies")
    order = [F.col("source"), F.col("size"), F.col("doc_id")]
    rows = stored(
        sized.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # One row per source and partition: how many rows of the source stand before it.
    runs = rows.groupBy("source", F.shiftright("_row", _ROW_BITS).alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    per_source = source_targets(rows, weights)
    runs = runs.join(per_source, runs["source"].eqNullSafe(per_source["source"])).select(
        runs["source"].alias("_source"), "_part", "_first", "_before", "source_size", "target"
    )
    placed = rows.join(
        runs, rows["source"].eqNullSafe(runs["_source"]) & (F.shiftright("_row", _ROW_BITS) == runs["_part"])
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rank = F.col("_before") + F.col("_row") - F.col("_first")
    crossed = F.floor(offset + (rank + 1) * expected) - F.floor(offset + rank * expected)
    return placed.withColumn("copies", crossed.cast("int")).drop("_row", "_source", "_part", "_first", "_before")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = mix(docs, weights, seed).filter("copies > 0")
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's size and target and the words the mix takes from it."""
    docs = table(spark, folder, "documents")
    mixed = mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
