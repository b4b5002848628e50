"""Exact top-k search by inner product over integer vectors, pruned with score bounds.

A vector's component x in dimension d is a posting of the term (d, sign of x)
with weight |x|.  Only postings whose sign equals the query's raise a score, by
at most |q| times the largest weight in the list.  Terms are sorted by that
bound.  Once k rows are scored, the smallest terms whose bounds add up to less
than the k-th best score are non-essential: a row outside all other lists
cannot get in.  Rows of essential lists are then scored term by term and leave
as soon as what they have plus the remaining bounds falls short.

Rows are dealt into shards and queries into blocks of fixed size; each task
searches one shard for one block and returns k rows a query, and a window
merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.storage import stored, table

SHARD_ROWS = 8192  # expected rows of a shard
BLOCK_QUERIES = 1024  # expected queries of a block


class Postings:
    """Lists of one shard: ``vectors`` (int64, a row each) with ``ids`` in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.columns = np.ascontiguousarray(vectors.T)
        self.most = np.maximum(self.columns.max(axis=1), 0)
        self.least = np.minimum(self.columns.min(axis=1), 0)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the ``k`` best rows but those with id ``own``; ties to the smaller id."""
        bounds = np.where(query > 0, query * self.most, query * self.least)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what terms from i on can still add
        first = self._likely(query, order, own, 4 * k)
        scores = self.vectors[first] @ query
        if len(first) < k:
            threshold = None
        else:
            threshold = np.partition(scores, len(scores) - k)[len(scores) - k]
        if threshold is None or threshold <= 0:
            left = np.flatnonzero(self.ids != own)  # rows outside every list can still get in
        else:
            essential = order[: int(np.argmax(rest < threshold))]
            raises = np.zeros(len(self.ids), bool)
            for d in essential:
                raises |= self.columns[d] > 0 if query[d] > 0 else self.columns[d] < 0
                if raises.all():
                    break
            left = np.flatnonzero(raises & (self.ids != own))
        got = np.zeros(len(left), np.int64)
        for step in range(0, len(order), 8):
            terms = order[step : step + 8]
            got += self.vectors[np.ix_(left, terms)] @ query[terms]
            if threshold is not None and step + 8 < len(order):
                competes = got + rest[step + 8] >= threshold
                left, got = left[competes], got[competes]
        best = np.lexsort((self.ids[left], -got))[:k]
        return left[best], got[best]

    def _likely(self, query: np.ndarray, order: np.ndarray, own: int, n: int) -> np.ndarray:
        """Some ``n`` rows with high weights in the leading terms, to start the threshold from."""
        lead = order[:8]
        partial = self.columns[lead].T @ query[lead]
        partial[self.ids == own] = np.iinfo(np.int64).min
        n = min(n, int((self.ids != own).sum()))
        return np.argpartition(-partial, n - 1)[:n] if n else np.empty(0, int)


def whole_components(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of each component; NULL for vectors that are NULL, empty or not finite throughout."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(finite & (F.size(embedding) > 0), scaled)


def search(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``v`` (array of long, NULL: takes no
    part).  A query skips rows with its own id.  Rows of another length than
    the query take no part in it.  Of rows that repeat a ``vec_id``, the one
    with the smallest vector counts.
    """
    once = lambda t: t.filter("v is not null and vec_id is not null").groupBy("vec_id", F.size("v").alias("dims")).agg(F.min("v").alias("v"))
    rows, queries = stored(once(rows)), stored(once(queries))
    shards = -(-max(1, rows.count()) // SHARD_ROWS)
    blocks = -(-max(1, queries.count()) // BLOCK_QUERIES)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", dealt(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("*", dealt(blocks).alias("block"), every(shards).alias("shard"))
    keys = ["shard", "block", "dims"]

    def best(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(asked):
            shard = shard.sort_values("vec_id")
            postings = Postings(shard["vec_id"].to_numpy(), np.stack(shard["v"].to_numpy()))
            for query_id, q in zip(asked["vec_id"], asked["v"]):
                at, scores = postings.top(np.asarray(q), query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": postings.ids[at], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    merged = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all vectors."""
    rows = table(spark, folder, "embeddings").select("vec_id", whole_components(F.col("embedding"), 1024).alias("v"))
    return search(rows, rows.filter("vec_id % 100 = 0"), 10)
