"""Near-duplicate vectors found by search on a pruned neighbour graph.

Every vector joins its nearest ``OVERLAP`` clusters.  The members of a cluster
are dealt into shards of bounded size; each shard links a vector with close
members that no closer link leads to (robust pruning), and a vector's lists
from all its shards are united.  Then the members of each cluster search every
shard of the cluster: greedily from the shard's medoid towards the query, then
outwards over all vectors within reach of the threshold.  Matches are verified
in double precision.  The links of a sample of vectors are counted by brute
force, and the search is repeated with a wider beam while too few were found.

Equal vectors are one node, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.components import components
from stockledger.llm.storage import stored, table

SHARD_ROWS = 2048  # expected vectors of a shard
OVERLAP = 2
DEGREE = 24  # links of a vector within a shard
POOL = 64  # nearest members that pruning chooses from
ALPHA = 1.2  # how much closer a link must lead to make another one needless
SLACK = 0.05  # the search expands vectors this far below the threshold
TRAINING_ROWS = 10_000  # expected vectors that cluster centres are fitted on
AUDITED = 200  # expected vectors whose links are counted by brute force
MIN_RECALL = 0.95


def usable(embedding: Column) -> Column:
    """The vector as doubles; NULL if it is NULL, zero or not finite throughout."""
    v = embedding.cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & F.exists(v, lambda x: x != 0), v)


def unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    x = np.stack([np.asarray(v, float) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centres = x[np.random.default_rng(5).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(turns):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-300), centres)
    return centres


def pruned_links(x: np.ndarray) -> list[np.ndarray]:
    """Robustly pruned neighbours of each row, nearest first, and the reverse links."""
    n, pool = len(x), min(POOL, len(x) - 1)
    if pool < 1:
        return [np.empty(0, int)] * n
    near = np.empty((n, pool), int)
    for at in range(0, n, 512):
        similar = x[at : at + 512] @ x.T
        similar[np.arange(len(similar)), np.arange(at, at + len(similar))] = -2
        some = np.argpartition(-similar, pool - 1, axis=1)[:, :pool]
        order = np.argsort(-np.take_along_axis(similar, some, 1), axis=1, kind="stable")
        near[at : at + 512] = np.take_along_axis(some, order, 1)
    distance = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,npd->np", x, x[near]), 0))
    open_, chosen = np.ones((n, pool), bool), np.zeros((n, pool), bool)
    for i in range(pool):
        taken = open_[:, i] & (chosen.sum(axis=1) < DEGREE)
        chosen[taken, i] = True
        between = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,npd->np", x[near[:, i]], x[near]), 0))
        open_ &= ~(taken[:, None] & (ALPHA * between <= distance))
    source, place = np.nonzero(chosen)
    target = near[source, place]
    ends = np.unique(np.stack([np.append(source, target), np.append(target, source)], 1), axis=0)
    return np.split(ends[:, 1], np.searchsorted(ends[:, 0], np.arange(1, n)))


def range_search(x: np.ndarray, links: list[np.ndarray], asked: np.ndarray, threshold: float, beam: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the rows of ``x`` at ``threshold`` or above that the graph leads to."""
    medoid = int((x @ x.mean(axis=0)).argmax())
    for i, q in enumerate(asked):
        seen = np.zeros(len(x), bool)
        seen[medoid] = True
        rows, scores = np.array([medoid]), np.array([x[medoid] @ q])
        expanded = np.zeros(1, bool)
        while True:
            reach = scores >= threshold - SLACK
            reach[np.argsort(-scores, kind="stable")[:beam]] = True
            turn = np.flatnonzero(reach & ~expanded)
            if not len(turn):
                break
            if scores[turn].max() < threshold - SLACK:
                turn = turn[np.argsort(-scores[turn])[:4]]
            expanded[turn] = True
            new = np.unique(np.concatenate([links[r] for r in rows[turn]]))
            new = new[~seen[new]]
            seen[new] = True
            rows, scores = np.append(rows, new), np.append(scores, x[new] @ q)
            expanded = np.append(expanded, np.zeros(len(new), bool))
        yield i, rows[scores >= threshold]


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row over the links a-b."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    return root


def _shards(nodes: DataFrame, centres: np.ndarray) -> DataFrame:
    """A row for each node and cluster it joins: ``cluster``, ``shard``, ``clusters``, ``node``, ``copies``, ``v``."""

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        close = np.argsort(-(unit(vectors.to_pylist()) @ centres.T), axis=1, kind="stable")[:, :OVERLAP]
        return pa.array(close.astype(np.int32).tolist(), pa.list_(pa.int32()))

    placed = stored(nodes.withColumn("clusters", nearest("v")))
    joined = placed.select("*", F.explode("clusters").alias("cluster"))
    parts = joined.groupBy("cluster").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    return joined.join(parts, "cluster").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))


def _build(shards: DataFrame) -> DataFrame:
    """United neighbour lists: ``node``, ``links``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["node"].to_numpy()
        return pd.DataFrame({"node": ids, "links": [ids[near] for near in pruned_links(unit(rows["v"]))]})

    lists = shards.select("cluster", "shard", "node", "v").groupBy("cluster", "shard").applyInPandas(build, "node long, links array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))


def _search(shards: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Links found: rows (``node``, ``root``, ``n``) that give a node's root in a task and the vectors it met there."""

    def search(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(asked):
            return pd.DataFrame({"node": [], "root": [], "n": []}, dtype="int64")
        members = members.sort_values("node")
        ids, copies = members["node"].to_numpy(), members["copies"].to_numpy()
        cluster = members["cluster"].iloc[0]
        links = [at[ids[at] == near] for near, at in ((np.asarray(l), np.minimum(np.searchsorted(ids, l), len(ids) - 1)) for l in members["links"])]
        homes, own = np.stack(members["clusters"].to_numpy()), np.stack(asked["clusters"].to_numpy())
        queries = asked["node"].to_numpy()
        all_ids, place = np.unique(np.append(ids, queries), return_inverse=True)
        met = np.zeros(len(queries), np.int64)
        a, b = [], []
        for i, found in range_search(unit(members["v"]), links, unit(asked["v"]), threshold, beam):
            found = found[ids[found] != queries[i]]
            # Two vectors may meet in several clusters; the smallest they share counts the link.
            shared = np.where((homes[found][:, :, None] == own[i]).any(axis=2), homes[found], np.iinfo(np.int32).max)
            met[i] = copies[found[shared.min(axis=1) == cluster]].sum() if len(found) else 0
            a.append(np.full(len(found), place[len(ids) + i]))
            b.append(place[found])
        root = _local_roots(len(all_ids), np.concatenate(a), np.concatenate(b))
        counted = pd.DataFrame({"node": queries, "root": all_ids[root[place[len(ids) :]]], "n": met})
        linked = pd.DataFrame({"node": ids, "root": all_ids[root[place[: len(ids)]]], "n": 0})
        out = pd.concat([counted, linked])
        return out[(out["node"] != out["root"]) | (out["n"] > 0)]

    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    left = shards.select("cluster", "shard", F.col("shards"), "node", "copies", "clusters", "v", "links")
    left = left.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("block")).drop("shards")
    right = shards.select("cluster", F.col("shard").alias("block"), every_shard.alias("shard"), "node", "clusters", "v")
    keys = ["cluster", "shard", "block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "node long, root long, n long")


def _audit(nodes: DataFrame, found: DataFrame, threshold: float, total: int) -> float:
    """Share of the links of some nodes, counted against all nodes, that ``found`` has."""
    draw = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(total)) < AUDITED
    asked = nodes.filter(draw).select("node", "v").toPandas()
    if not len(asked):
        return 1.0
    ids, x = asked["node"].to_numpy(), unit(asked["v"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            close = (unit(rows["v"]) @ x.T >= threshold) & (rows["node"].to_numpy()[:, None] != ids)
            yield pd.DataFrame({"node": ids, "n": (close * rows["copies"].to_numpy()[:, None]).sum(axis=0)})

    true = nodes.select("node", "copies", "v").mapInPandas(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    have = found.filter(draw).groupBy("node").agg(F.sum("n").alias("have"))
    both = true.join(have, "node", "left").agg(F.sum("n").alias("n"), F.sum(F.least("n", F.coalesce("have", F.lit(0)))).alias("have")).first()
    return both.have / both.n if both.n else 1.0


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``) with a cosine of ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.  Vectors that
    are NULL, zero or not finite link with nothing.  Vectors are compared with
    those of their own length.  Rows that repeat a ``vec_id`` share its component.
    """
    rows = stored(embeddings.select("vec_id", usable(F.col("embedding")).alias("v")))
    held = rows.filter("v is not null and vec_id is not null")
    nodes = stored(held.groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    same = held.join(nodes, "v").select("vec_id", "node", "copies")
    found = None
    for size in [r.d for r in nodes.select(F.size("v").alias("d")).distinct().collect()]:
        of_size = nodes.filter(F.size("v") == size)
        part = _links(of_size, threshold)
        found = part if found is None else found.union(part)
    if found is None:
        found = nodes.select("node", F.col("node").alias("root"), F.lit(0).cast("long").alias("n"))
    groups = components(found.select("node", "root").union(same.select("node", "vec_id"))).withColumnRenamed("node", "_id")
    met = found.groupBy("node").agg(F.sum("n").alias("n"))
    counts = same.join(met, "node", "left").select(
        F.col("vec_id").alias("_vec"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    counts = counts.groupBy("_vec").agg(F.max("n").alias("n"))
    component = F.coalesce("component", "vec_id")
    return (
        rows.join(counts, rows["vec_id"] == counts["_vec"], "left")
        .join(groups, rows["vec_id"] == groups["_id"], "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def _links(nodes: DataFrame, threshold: float) -> DataFrame:
    total = nodes.count()
    draw = F.pmod(F.xxhash64("node", F.lit("centres")), F.lit(total)) < TRAINING_ROWS
    sample = unit(nodes.filter(draw).select("v").toPandas()["v"]) if total > SHARD_ROWS else None
    if sample is None:
        sample = unit([nodes.first().v])
    centres = fit_centres(sample, max(1, round(OVERLAP * total / SHARD_ROWS)))
    shards = _shards(nodes, centres)
    shards = stored(shards.join(_build(shards), "node"))
    for beam in (8, 32, 128):
        found = stored(_search(shards, threshold, beam))
        recall = _audit(nodes, found, threshold, total)
        if recall >= MIN_RECALL:
            return found
    raise RuntimeError(f"the graph search found only {recall:.1%} of the audited links")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
