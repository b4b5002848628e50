"""What finding near-duplicate texts costs: rows looked up, turns taken and memory of a worker."""

from __future__ import annotations

import tracemalloc

from stockledger.llm import components, minhash


def test_groups_are_looked_up_once_a_text(spark, monkeypatch):
    shared = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{shared} end{i}") for i in range(20)], "doc_id long, text string")
    looked_up, grouped = [], minhash._grouped

    def counted(nodes, groups):
        looked_up.append((nodes.count(), nodes.select("node").distinct().count()))
        return grouped(nodes, groups)

    monkeypatch.setattr(minhash, "_grouped", counted)
    assert {r.component_id for r in minhash.near_duplicates(docs, words=2).collect()} == {0}
    assert looked_up and all(rows == texts for rows, texts in looked_up)


def test_links_that_are_stars_take_no_turn(spark, monkeypatch):
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: written.append(1) or stored(df))
    links = spark.createDataFrame([(1, 2), (3, 1), (7, 9), (4, 4)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 9: 7}
    assert len(written) == 1


def test_lists_of_lending_bins_take_little_memory():
    bins = minhash.FRESH_BANDS * minhash.FRESH_ROWS
    minhash._lenders.cache_clear()
    tracemalloc.start()
    try:
        lists, places = minhash._lenders(bins)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * bins * bins
    assert (lists[0] < bins).all() and (lists[places[5], range(bins)] == 5).all()
