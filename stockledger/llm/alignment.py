"""Alignment of the tokens that two tokenizers make of the same text.

Each tokenizer's tokens and the bytes they cover form an incidence matrix: a
row per token, a column per byte.  The matrices are kept in compressed rows,
and the product of one with the other's transpose links the tokens that share
a byte: every byte for overlaps, the last one only for tokens that end
together.  Where tokens end together, both cut the text; between two cuts lies
a group of tokens, and the product of the group matrices links all tokens of a
group.

Two tokens can only end together if the bytes of one end with those of the
other, so the vocabularies alone bound how many pairs of ids there are.  The
counts of these pairs over a corpus are small, whatever the corpus holds.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, stored, table
from stockledger.llm.vocabulary import Vocabulary, load_vocabulary

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CHARS_AT_ONCE = 1 << 20  # texts are aligned together up to this length


class Rows(NamedTuple):
    """A matrix of zeros and ones by compressed rows: row i has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (sizes[0] numbers), first[1], ..."""
    offsets = _offsets(sizes)
    return np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])


def incidence(first: np.ndarray, last: np.ndarray, width: int) -> Rows:
    """Row i has ones from ``first[i]`` to ``last[i]``."""
    sizes = last - first + 1
    return Rows(_offsets(sizes), _ranges(first, sizes), width)


def transposed(m: Rows) -> Rows:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    order = np.argsort(m.columns, kind="stable")
    return Rows(_offsets(np.bincount(m.columns, minlength=m.width)), rows[order], len(m.starts) - 1)


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``a`` times ``b``: row i adds up the rows of ``b`` that row i of ``a`` names."""
    sizes = np.diff(b.starts)[a.columns]
    columns = b.columns[_ranges(b.starts[a.columns], sizes)]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    keys = rows * b.width + columns
    if np.all(keys[1:] > keys[:-1]):
        return rows, columns, np.ones(len(keys), np.int64)
    keys, values = np.unique(keys, return_counts=True)
    return keys // b.width, keys % b.width, values


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens, by number, that end together.  The ends are rising byte offsets."""
    width = int(max(a_ends[-1:].sum(), b_ends[-1:].sum())) + 1
    rows, columns, _ = product(incidence(a_ends, a_ends, width), transposed(incidence(b_ends, b_ends, width)))
    return rows, columns


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many."""
    first = lambda ends: np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
    width = int(max(a_ends[-1:].sum(), b_ends[-1:].sum()))
    return product(incidence(first(a_ends), a_ends - 1, width), transposed(incidence(first(b_ends), b_ends - 1, width)))


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens of the same group."""
    cuts = a_ends[common_ends(a_ends, b_ends)[0]]
    a, b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    rows, columns, _ = product(incidence(a, a, len(cuts) + 1), transposed(incidence(b, b, len(cuts) + 1)))
    return rows, columns


def _byte_encoding(vocabulary: Vocabulary, token_bytes: dict[int, bytes]) -> tiktoken.Encoding:
    """An encoder for plain texts; ids must rise in the order of the merges, as they stand for it."""
    merged = [vocabulary.ids[a + b] for a, b in sorted(vocabulary.ranks, key=vocabulary.ranks.__getitem__)]
    if merged != sorted(merged):
        raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
    plain = {b: i for i, b in token_bytes.items() if i not in vocabulary.special.values()}
    return tiktoken.Encoding("plain", pat_str=_SPLIT, mergeable_ranks=plain, special_tokens={})


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    if pieces.is_byte(i):
        return bytes([int(pieces.id_to_piece(i)[1:-1], 16)])
    if pieces.is_control(i) or pieces.is_unknown(i):
        return b""
    return pieces.id_to_piece(i).replace("▁", " ").encode()


class Tokenizers:
    """A byte-level BPE (A) and a sentencepiece model (B), the bytes of their tokens and the pairs that can end together."""

    def __init__(self, vocabulary_json: str, piece_model: bytes):
        vocabulary = Vocabulary(vocabulary_json)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        by_id = vocabulary.token_bytes()
        self._a = _byte_encoding(vocabulary, by_id)
        self.a_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.b_bytes = [_piece_bytes(self._pieces, i) for i in range(self._pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        self.pairs = self._linkable()  # a * len(b_bytes) + b, rising

    def _linkable(self) -> np.ndarray:
        by_bytes = [defaultdict(list), defaultdict(list)]
        for ids, known in zip(by_bytes, (self.a_bytes, self.b_bytes)):
            for i, b in enumerate(known):
                if b:
                    ids[b].append(i)
        a_ids, b_ids, n = *by_bytes, len(self.b_bytes)
        pairs = {i * n + j for b, a in a_ids.items() for k in range(len(b)) for j in b_ids.get(b[k:], ()) for i in a}
        pairs |= {i * n + j for b, js in b_ids.items() for k in range(len(b)) for i in a_ids.get(b[k:], ()) for j in js}
        return np.array(sorted(pairs), np.int64)

    @property
    def names(self) -> np.ndarray:
        """Ids in decimal as they stand in a list of groups: inside and at the end of a group, for A and for B."""
        a, b = range(len(self.a_bytes)), range(len(self.b_bytes))
        return np.array([f"{i}{end}" for ids, ends in ((a, ",|"), (b, ",;")) for end in ends for i in ids], object)

    def encode(self, texts: Sequence[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of each text by A, after a blank, and by B; none where the two don't cover the same bytes."""
        found = []
        for text, b in zip(texts, self._pieces.encode(list(texts), num_threads=1)):
            whole = f" {text}"
            a = self._a.encode_ordinary(whole) if text else []
            same = text and whole.encode() == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((a, b) if same else ([], []))
        return found


@lru_cache(maxsize=1)
def _tokenizers(vocabulary_json: str, piece_model: bytes) -> tuple[Tokenizers, np.ndarray]:
    both = Tokenizers(vocabulary_json, piece_model)
    return both, both.names


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


def align_texts(texts: Sequence[str], both: Tokenizers, names: np.ndarray) -> list[dict]:
    """Align several texts in one go: their tokens stand one after another, and every text's end is a cut."""
    encoded = both.encode(texts)
    a, b = (_flat([ids[k] for ids in encoded]) for k in (0, 1))
    a_ends, b_ends = np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])
    last_a, last_b = common_ends(a_ends, b_ends)  # the last tokens of each group
    numbers = np.searchsorted(both.pairs, a[last_a] * len(both.b_bytes) + b[last_b]).astype("<u4")
    # In the list of groups, a token of A stands behind the earlier groups of B, one of B behind its own group of A.
    n_a, n_b = len(both.a_bytes), len(both.b_bytes)
    a_codes, b_codes = a.copy(), b + 2 * n_a
    a_codes[last_a] += n_a
    b_codes[last_b] += n_b
    group_a, group_b = (np.searchsorted(last, np.arange(len(x))) for last, x in ((last_a, a), (last_b, b)))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]] = a_codes
    codes[np.arange(len(b)) + (last_a + 1)[group_b]] = b_codes
    tokens = _offsets([len(x) + len(y) for x, y in encoded])
    groups = np.searchsorted(last_a, _offsets([len(x) for x, _ in encoded]))
    return [
        {
            "n_a": len(x),
            "n_b": len(y),
            "n_groups": int(groups[i + 1] - groups[i]),
            "groups": "".join(names[codes[tokens[i] : tokens[i + 1]]].tolist())[:-1],
            "links": numbers[groups[i] : groups[i + 1]].tobytes(),
        }
        for i, (x, y) in enumerate(encoded)
    ]


_KIND = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.binary())])


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of limited length; one long text is a list of its own."""
    some, size = [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= _CHARS_AT_ONCE:
            yield some
            some, size = [], 0
    yield some


def align(text: Column, vocabulary_json: str, piece_model: bytes) -> Column:
    """Struct of the numbers of tokens ``n_a`` and ``n_b`` and groups, the ``groups`` and the ``links`` of a text.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.  ``links`` packs the pairs of
    tokens that end together, numbered by their place in ``Tokenizers.pairs``.  Special strings are plain text.
    NULL and empty texts, and texts whose tokens don't give back their bytes, have no tokens.
    """
    keep_batches_small()

    @F.arrow_udf("n_a long, n_b long, n_groups long, groups string, links binary")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both, names = _tokenizers(vocabulary_json, piece_model)
        for texts in batches:
            yield pa.array((row for some in _together(texts) for row in align_texts(some, both, names)), _KIND)

    return aligned(text)


def link_counts(links: DataFrame, n_pairs: int) -> np.ndarray:
    """How often each numbered pair is linked in the whole corpus; one column of packed ``links``.

    Every task counts its own links first.  One number per pair reaches the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pairs, np.int64)
        for batch in batches:
            numbers = np.frombuffer(b"".join(x for x in batch.column(0).to_pylist() if x), "<u4")
            counts += np.bincount(numbers, minlength=n_pairs)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])

    found = links.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_pairs, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def judge_links(links: Column, counts: np.ndarray, b_of_pair: np.ndarray) -> Column:
    """Struct of ``n_best``, links whose pair is the most frequent of its B id (ties included), and ``count_sum``."""
    most = np.zeros(int(b_of_pair.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_of_pair, counts)
    best = counts == most[b_of_pair]

    @F.arrow_udf("n_best long, count_sum long")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            each = [np.frombuffer(x or b"", "<u4") for x in packed.to_pylist()]
            rows = ({"n_best": int(best[x].sum()), "count_sum": int(counts[x].sum())} for x in each)
            yield pa.array(rows, pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))

    return judged(links)


def align_documents(docs: DataFrame, vocabulary_json: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of every text and judge its links by their counts over all ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``, the digest of the list of groups (empty
    without tokens).  NULL ids and repeated rows are kept as they are.
    """
    both = Tokenizers(vocabulary_json, piece_model)
    found = docs.select("doc_id", align(F.col("text"), vocabulary_json, piece_model).alias("r"))
    digest = F.when(F.col("r.n_a") > 0, F.sha2(F.col("r.groups").cast("binary"), 256)).otherwise("")
    found = stored(found.select("doc_id", "r.n_a", "r.n_b", "r.n_groups", "r.links", digest.alias("groups_sha256")))
    counts = link_counts(found.select("links"), len(both.pairs))
    judged = judge_links(F.col("links"), counts, both.pairs % len(both.b_bytes))
    n_links = (F.octet_length("links") / 4).cast("long").alias("n_links")
    rows = found.select("doc_id", "n_a", "n_b", "n_groups", n_links, judged.alias("j"), "groups_sha256")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "j.n_best", "j.count_sum", "groups_sha256")


def load_piece_model(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_alignment(
    spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return align_documents(table(spark, folder, "documents"), load_vocabulary(vocabulary), load_piece_model(pieces))
