"""Parent-pointer trees: pruning orphaned subtrees and root paths.

Both climb by pointer doubling: every node first points at its parent, then in
each round at what its target points at, so the distance covered doubles.  A
tree of depth d takes about log2(d) rounds of one join each.  Nodes in or below
a cycle never arrive; the climb ends with the first round in which no node
arrives, since some node has every distance up to the greatest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import stored as checkpoint


def _climb(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Where each node's chain of parents ends.

    Returns ``_id``, ``_up`` (NULL once the end is reached), ``_lost`` (the chain ends at a
    parent that does not exist) and ``_path``, the ids from the end down to the node.
    """
    ids = nodes.select(F.col(id_col).alias("_known")).distinct()
    parent = F.col(parent_col)
    lost = parent.isNotNull() & F.col("_known").isNull()
    state = checkpoint(
        nodes.join(ids, parent == F.col("_known"), "left").select(
            F.col(id_col).alias("_id"),
            F.col("_known").alias("_up"),
            lost.alias("_lost"),
            F.array(F.col(id_col)).alias("_path"),
        )
    )
    arrived = state.filter("_up is null").count()
    while True:
        targets = state.select(
            F.col("_id").alias("_at"),
            F.col("_up").alias("_next"),
            F.col("_lost").alias("_next_lost"),
            F.col("_path").alias("_above"),
        )
        moved = state.filter("_up is not null").join(targets, F.col("_up") == F.col("_at"))
        moved = moved.select("_id", "_next", "_next_lost", F.concat("_above", "_path"))
        # Dealt out anew: a union has the partitions of both sides, twice as many each round.
        state = checkpoint(state.filter("_up is null").union(moved).repartition("_id"))
        before, arrived = arrived, state.filter("_up is null").count()
        if arrived == before:
            return state


def prune_orphans(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Keep nodes whose parent is NULL or itself kept, to a fixed point.

    Removing a node removes its whole subtree.  A node that is its own parent,
    and nodes on or below a cycle, stay.  ``nodes`` must carry unique ids.
    """
    lost = _climb(nodes, id_col, parent_col).filter("_lost").select("_id")
    return nodes.join(lost, nodes[id_col] == lost["_id"], "left_anti")


def root_paths(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Root, depth and root-first path of each node that reaches a root (a NULL parent).

    Returns ``id_col, root_id, depth, path``; nodes below a cycle or a missing parent are absent.
    """
    ended = _climb(nodes, id_col, parent_col).filter("_up is null and not _lost")
    return ended.select(
        F.col("_id").alias(id_col),
        F.col("_path")[0].alias("root_id"),
        (F.size("_path") - 1).alias("depth"),
        F.col("_path").alias("path"),
    )
