"""Near-duplicate documents by MinHash with one permutation.

A document's word shingles are hashed once and dealt into bins; the least hash
of each bin is its signature, and an empty bin borrows from a filled one
(Shrivastava, 2017).  Documents that agree on a band of bins meet in a bucket.
There, each is compared with the centre of the bucket, on the full shingle
sets: the member that meets most others in all its buckets, which is the
original that the rest were copied from, where there is one.

Some buckets then still hold several groups: texts a little too different, or
families made from one template.  All texts that met others meet again in passes
over fresh, stricter bands, and each is compared with two members of another
group in its bucket at most.  The passes end when one joins no more groups.  So
the number of comparisons grows with the number of documents, never with the
square of a group.  Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.components import components
from stockledger.llm.storage import keep_batches_small, stored, table

BANDS, ROWS = 24, 6  # a pair at similarity 0.8 misses every band once in 1,500 cases
FRESH_BANDS, FRESH_ROWS = 96, 12  # of later passes: they part texts 75 % alike and find a link at 0.8 most of the time
_KEPT_WORDS = 100_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


_word_hashes = _WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of ``text``.

    A to Z are lower-cased, words lie between ASCII blanks.  A text of fewer
    words is one shingle as a whole; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_word_hashes.__getitem__, found), np.uint64, len(found))
    k = min(words, len(h))
    rolled = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        rolled = _mix(rolled * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - k + 1 + i])
    return np.unique(rolled)


@lru_cache(maxsize=4)
def _lenders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Column j lists the bins that bin j may borrow from, itself first; also the place of each bin in these lists."""
    lists, places = np.empty((2, bins, bins), np.uint16)
    for j in range(bins):  # by column: sorting all at once takes ten times the memory of the result
        order = _mix(np.arange(j + 1, bins * bins + 1, bins, dtype=np.uint64))
        order[j] = 0
        lists[:, j] = order.argsort()
        places[lists[:, j], j] = np.arange(bins)
    return lists, places


def signature(hashes: np.ndarray, bins: int, seed: int = 0) -> np.ndarray:
    """The least hash of each bin; ``hashes`` must not be empty."""
    dealt = _mix(hashes ^ _mix(np.array([seed + 1], np.uint64)))
    bin_of = (dealt % np.uint64(bins)).astype(np.int64)
    least = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, bin_of, dealt)
    filled = np.flatnonzero(np.bincount(bin_of, minlength=bins))
    if len(filled) < bins:
        lists, places = _lenders(bins)
        least = least[lists[places[filled].min(axis=0), np.arange(bins)]]
    return least


def band_keys(hashes: np.ndarray, bands: int = BANDS, rows: int = ROWS, seed: int = 0) -> np.ndarray:
    """The bucket of each band."""
    values = signature(hashes, bands * rows, seed).reshape(bands, rows)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, i])
    return key.view(np.int64)


def _sketch(text: Column, words: int) -> Column:
    """Struct of the set's size, a 128-bit digest of the set and the bucket of each band."""
    kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    keep_batches_small()

    @F.arrow_udf("n long, digest binary, bands array<long>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in texts:
                s = shingles(t.as_py(), words)
                digest = xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                rows.append({"n": len(s), "digest": digest, "bands": band_keys(s) if len(s) else None})
            yield pa.array(rows, kind)

    return sketches(text)


def _shingle_column(text: Column, words: int) -> Column:
    keep_batches_small()

    @F.arrow_udf("array<long>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shingles(t.as_py(), words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return hashes(text)


def _fresh_bands(shingle_set: Column, seed: int) -> Column:
    keep_batches_small()

    @F.arrow_udf("array<long>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in batches:
            found = [band_keys(s.values.to_numpy().view(np.uint64), FRESH_BANDS, FRESH_ROWS, seed) for s in sets]
            yield pa.array(found, pa.list_(pa.int64()))

    return bands(shingle_set)


def _meetings(nodes: DataFrame) -> DataFrame:
    """Nodes (``node``, ``bands``) in buckets with others: ``node``, these ``buckets`` and its ``company``, the sum of their sizes."""
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = placed.join(sizes, "bucket").groupBy("node")
    return met.agg(F.collect_list("bucket").alias("buckets"), F.sum("size").alias("company"))


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the ``group`` of each."""
    label = groups.toDF("node", "_group")
    return nodes.join(label, "node", "left").withColumn("group", F.coalesce("_group", "node")).drop("_group")


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of a member of a bucket and one of two others there, if their groups differ.

    The two are the centre, which has most company, and one drawn by hash.
    ``group_a`` and ``group_b`` are the groups of the pair.
    """
    placed = met.select("node", "group", "company", F.explode("buckets").alias("bucket"))
    end = F.struct("node", "group")
    ends = placed.groupBy("bucket").agg(
        F.min("group").alias("lo"),
        F.max("group").alias("hi"),
        F.max_by(end, F.struct("company", -F.col("node"))).alias("centre"),
        F.min_by(end, F.struct(F.xxhash64("bucket", "node"), "node")).alias("other"),
    )
    apart = F.filter(F.array("centre", "other"), lambda e: e["group"] != F.col("group"))
    pairs = placed.join(ends.filter("lo < hi"), "bucket").select(end.alias("one"), F.explode(apart).alias("two"))
    a, b = F.least("one", "two"), F.greatest("one", "two")
    return pairs.select(a["node"].alias("a"), b["node"].alias("b"), a["group"].alias("group_a"), b["group"].alias("group_b")).distinct()


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups of those ``pairs`` whose full sets share ``percent`` % of their union."""
    left, right = sets.select("node", "set").toDF("a", "set_a"), sets.select("node", "set").toDF("b", "set_b")
    both = pairs.join(right, "b").join(left, "a")
    sizes, shared = F.size("set_a") + F.size("set_b"), F.size(F.array_intersect("set_a", "set_b"))
    both = both.select("group_a", "group_b", sizes.alias("sizes"), shared.alias("shared"))
    return both.filter(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("group_a", "group_b")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after some were joined: ``links`` has the new component of each of these."""
    moved = groups.join(links.toDF("component", "_joined"), "component", "left")
    single = links.join(groups, "node", "left_anti")  # nodes that had no link before
    return moved.select("node", F.coalesce("_joined", "component").alias("component")).union(single)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Takes ``doc_id`` (long) and ``text``; returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``, one row
    per input row.  Texts without words link with nothing.  Rows that share a
    ``doc_id`` are one node: they share its component.  A NULL id forms no links.
    """
    sketched = stored(
        docs.select("doc_id", _sketch(F.col("text"), words).alias("s")).select("doc_id", "s.n", "s.digest", "s.bands")
    )
    linkable = sketched.filter("doc_id is not null and digest is not null")
    first = stored(linkable.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    copies = linkable.select("doc_id", "digest").join(first.select("digest", "node"), "digest").filter("doc_id > node")
    met = stored(_meetings(first))
    asked = stored(met.select(F.col("node").alias("doc_id"), "company"))  # a small table, so texts need not be shuffled
    texts = docs.select("doc_id", "text").join(asked, "doc_id")
    sets = stored(texts.select(F.col("doc_id").alias("node"), "company", _shingle_column(F.col("text"), words).alias("set")))
    compared = stored(_pairs(met.withColumn("group", F.col("node"))))
    found = components(_alike(compared, sets, percent).union(copies.select("node", "doc_id")))
    compared = compared.select("a", "b")
    for turn in count(1):
        fresh = sets.select("node", "company", _fresh_bands(F.col("set"), turn).alias("buckets"))
        again = stored(_grouped(fresh, found))  # read twice below, and the bands take long to find
        pairs = stored(_pairs(again).join(compared, ["a", "b"], "left_anti"))
        new = components(_alike(pairs, sets, percent))
        if new.isEmpty():
            break
        compared = compared.union(pairs.select("a", "b"))
        found = stored(_joined(found, new))
    component = F.coalesce("component", "doc_id")
    return sketched.join(found, sketched["doc_id"] == found["node"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str, words: int = 2) -> DataFrame:
    """Near-duplicate groups of all documents over ``words``-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words)
