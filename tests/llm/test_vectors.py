"""Vector operators against brute force, with NULL, zero, repeated and unfit vectors among the rows."""

from __future__ import annotations

import numpy as np

from stockledger.llm import topk, vector_graph
from stockledger.llm.components import components

KINDS = "vec_id long, embedding array<float>, component string"


def some_vectors(n: int = 300) -> list[tuple]:
    rng = np.random.default_rng(7)
    bases = rng.normal(size=(n // 6, 16))
    x = np.vstack([bases + rng.normal(size=bases.shape) * s for s in (0, 0, 0.02, 0.1, 0.2, 0.3)])
    rows = [(i + 1, v.astype(np.float32).tolist(), "x") for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [0.0] * 15, [None] + [1.0] * 15]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)]


def test_near_duplicate_vectors_equal_brute_force(spark):
    rows = some_vectors()
    got = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, KINDS)).collect()}
    ids = np.array([r[0] for r in rows if r[0] < 1000])
    x = vector_graph.unit([r[1] for r in rows if r[0] < 1000])
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    assert [got[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root, 10**6).min(axis=1))
    assert [got[i].component_id for i in ids] == root.tolist()
    assert all(got[i].kept and got[i].n_links == 0 for i in got if i >= 1000)


def test_vectors_of_no_rows(spark):
    empty = spark.createDataFrame([], KINDS)
    assert vector_graph.near_duplicate_vectors(empty).count() == 0
    v = empty.select("vec_id", topk.whole_components(empty["embedding"], 8).alias("v"))
    assert topk.search(v, v).count() == 0


def test_top_k_equals_brute_force(spark):
    df = spark.createDataFrame(some_vectors(), KINDS)
    v = df.select("vec_id", topk.whole_components(df["embedding"], 8).alias("v"))
    rows = {r.vec_id: np.array(r.v) for r in v.filter("v is not null and size(v) = 16").collect()}
    got = {}
    for r in topk.search(v, v.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in [i for i in rows if i % 20 == 0]:
        best = sorted(((-int(x @ rows[q]), i) for i, x in rows.items() if i != q))[:10]
        assert got[q] == [(i, -s) for s, i in best]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 200)] + [(500, 400), (400, 400), (400, 500)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 201)} | {400: 400, 500: 400}
