"""Token alignment against a version that walks the texts token by token."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockledger.llm import alignment
from stockledger.llm.vocabulary import byte_letters, load_vocabulary

PARTS = ["the", " ", "  ", "\n", "ing", "é", "中", "1", "<|endoftext|>", "</s>", "▁", "👍🏽", "'s", "Straße", "\t", "\0", "�", "ﬁ"]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    return load_vocabulary("byte_bpe_50k.json"), alignment.load_piece_model("piece_bpe_32k.model")


def by_hand(texts: list[str | None], files: tuple[str, bytes]) -> list[tuple]:
    """Expected rows without ids, from the libraries' own ids."""
    a_library = Tokenizer.from_str(files[0])
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    byte = {letter: i for i, letter in enumerate(byte_letters())}

    def b_bytes(i: int) -> bytes:
        piece = b_library.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = a_library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        a_parts = [bytes(byte[x] for x in a_library.id_to_token(i)) for i in a]
        b_parts = [b_bytes(i) for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            a = b = []
        groups, links, i, j, at_a, at_b = [], [], 0, 0, 0, 0
        while i < len(a):
            group = ([a[i]], [b[j]])
            at_a, at_b, i, j = at_a + len(a_parts[i]), at_b + len(b_parts[j]), i + 1, j + 1
            while at_a != at_b:
                if at_a < at_b:
                    group[0].append(a[i])
                    at_a, i = at_a + len(a_parts[i]), i + 1
                else:
                    group[1].append(b[j])
                    at_b, j = at_b + len(b_parts[j]), j + 1
            groups.append(group)
            links.append((group[0][-1], group[1][-1]))
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for r in rows for pair in r[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    listed = lambda ids: ",".join(map(str, ids))
    return [
        (
            n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(";".join(f"{listed(x)}|{listed(y)}" for x, y in groups).encode()).hexdigest() if n_a else "",
        )
        for n_a, n_b, groups, links in rows
    ]


def test_alignment_equals_a_walk_over_the_tokens(spark, files):
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|>", "word " * 300_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(df, *files).collect()}
    assert got == dict(enumerate(by_hand(texts, files)))
    assert alignment.align_documents(df.limit(0), *files).count() == 0


def test_products_equal_those_of_full_matrices():
    rng = np.random.default_rng(3)
    for _ in range(60):
        size = int(rng.integers(1, 30))
        a, b = (np.unique(np.append(rng.integers(1, size + 1, 12), size)) for _ in range(2))
        cover = lambda ends: np.array([[lo <= k < hi for k in range(size)] for lo, hi in zip([0, *ends[:-1]], ends)], int)
        rows, columns, shared = alignment.overlaps(a, b)
        full = np.zeros((len(a), len(b)), int)
        full[rows, columns] = shared
        assert (full == cover(a) @ cover(b).T).all()
        assert list(zip(*alignment.common_ends(a, b))) == [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x == y]
        cuts = np.intersect1d(a, b)
        group = lambda end: int(np.searchsorted(cuts, end))
        want = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if group(x) == group(y)]
        assert list(zip(*alignment.shared_groups(a, b))) == want
