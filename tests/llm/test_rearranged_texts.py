"""Moved middles and fingerprints on small rows, with NULL, empty, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import fill_middle, spot_signatures

PARTS = ["word", "A", " ", "\n", "é", "中", "👍🏽", "12", "<P", ">", "<S", "ß", "_"]


def some_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [None, "", "a", "<", "a<M>b", "x" * 100_000, "long text, " * 30_000, *made]


def test_middles_equal_cuts_by_regular_expression(spark):
    texts = some_texts(500, 1)
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    cut = fill_middle.fill_in_middle(df)
    rows = cut.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.back == text
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = map("".join, (units[:a], units[a:b], units[b:]))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *want)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_middles_of_no_rows_and_null_ids(spark):
    df = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    first, second = fill_middle.fill_in_middle(df).collect()
    assert first == second
    assert fill_middle.fill_in_middle(df.limit(0)).count() == 0


def test_skip_list_finds_every_rank():
    starts = np.concatenate(([0], np.cumsum(np.random.default_rng(1).integers(1, 9, 5000))))
    units = fill_middle.SkipList(starts)
    assert len(units.lanes) > 2
    assert [units.find(i) for i in range(len(starts))] == starts.tolist()


def test_fingerprints_of_neighbours_equal_a_walk_in_order(spark):
    texts = some_texts(300, 2) + ["the cat sat on the mat and it was happy " * 3] * 2
    ids = [i * 7 - 20 for i in range(len(texts))]
    rows = list(zip(ids, texts))
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(spot_signatures.compare_with_next(df).collect())
    assert [r.doc_id for r in got] == ids
    sets = [set(spot_signatures.signatures(t or "").tolist()) for t in texts]
    alike = lambda a, b: len(a & b) / len(a | b) if a or b else 1.0
    rounded = lambda x: pytest.approx(x if x >= spot_signatures.LEAST else 0.0)
    for i, r in enumerate(got):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == rounded(alike(sets[i], set(spot_signatures.signatures(edited).tolist())))
        assert r.near_next == rounded(alike(sets[i], sets[(i + 1) % len(texts)]))
    assert got[-1].fingerprint == got[-2].fingerprint != "" and got[-2].near_next == 1


def test_fingerprints_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(None, "The end of the story.")], "doc_id long, text string")
    (only,) = spot_signatures.compare_with_next(df).collect()
    assert only.near_next == 1 and only.doc_id is None
    assert spot_signatures.compare_with_next(df.limit(0)).count() == 0


def test_length_classes_never_part_sets_that_are_alike():
    for least in (0.01, 0.5, 0.8):
        for a in range(1, 300):
            for b in range(a, 300):
                if a / b >= least:
                    assert abs(spot_signatures.length_class(a, least) - spot_signatures.length_class(b, least)) <= 1
