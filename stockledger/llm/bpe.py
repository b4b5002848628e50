"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is one token that its encoding ends with.  An
automaton over the vocabulary reports the tokens that end at each position; a
token is the last one of a prefix exactly if it stays apart from the last
token of what stands before it, that is, if the two strings joined encode as
these two tokens.  Following the last tokens back from the end gives the ids.
Ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, table
from stockledger.llm.vocabulary import Vocabulary, load_vocabulary, pieces

KEPT = 500_000  # pieces and words that a worker remembers before it starts afresh; twice as many pair tests


class _Apart(dict):
    """Whether two neighbouring tokens stay as they are when their joined text is encoded."""

    def __init__(self, vocabulary: Vocabulary, kept: int):
        super().__init__()
        self.merged, self.kept = vocabulary.merged, kept

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= self.kept:
            self.clear()
        left, right = pair
        apart = self[pair] = self.merged(left + right) == ([left, right] if left else [right])
        return apart


class _WordIds(dict):
    """Packed ids by pre-token, computed on first use."""

    def __init__(self, vocabulary: Vocabulary, kept: int):
        super().__init__()
        self.vocabulary, self.kept = vocabulary, kept
        self.packed = {token: i.to_bytes(4, "little") for token, i in vocabulary.ids.items()}
        self.apart = _Apart(vocabulary, 2 * kept)
        self.matches = ahocorasick.Automaton()
        for token in vocabulary.ids:
            self.matches.add_word(token, (token, len(token)))
        self.matches.make_automaton()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.kept:
            self.clear()
        ids = self[word] = b"".join(map(self.packed.__getitem__, self.tokens(word)))
        return ids

    def tokens(self, word: str) -> list[str]:
        """Encode one pre-token."""
        if word in self.vocabulary.ids and self.apart["", word]:
            return [word]
        last = [""] + [None] * len(word)  # the last token of each prefix
        apart = self.apart
        for at, (token, size) in self.matches.iter(word):
            if last[at + 1] is None and (before := last[at + 1 - size]) is not None and apart[before, token]:
                last[at + 1] = token
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]


class _PieceIds(dict):
    """Packed ids by piece, computed on first use."""

    def __init__(self, vocabulary: Vocabulary, kept: int):
        super().__init__()
        self.pre_tokens, self.words, self.kept = vocabulary.pre_tokens, _WordIds(vocabulary, kept), kept

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.kept:
            self.clear()
        ids = self[piece] = b"".join(map(self.words.__getitem__, self.pre_tokens(piece)))
        return ids


class BpeEncoder:
    """Encodes texts to packed ids."""

    def __init__(self, vocabulary_json: str, kept: int = KEPT):
        self._vocabulary = Vocabulary(vocabulary_json)
        self._ids = _PieceIds(self._vocabulary, kept)

    def encode(self, text: str | None) -> bytes:
        parts = []
        for part, special in self._vocabulary.plain_and_special(text or ""):
            if special:
                parts.append(np.array([self._vocabulary.special[part]], "<u4").tobytes())
            else:
                parts.extend(map(self._ids.__getitem__, pieces(part)))
        return b"".join(parts)


@lru_cache(maxsize=1)
def _encoder(vocabulary_json: str, kept: int = KEPT) -> BpeEncoder:
    return BpeEncoder(vocabulary_json, kept)


@lru_cache(maxsize=1)
def _token_bytes(vocabulary_json: str) -> dict[int, bytes]:
    return Vocabulary(vocabulary_json).token_bytes()


def decode_ids(packed: bytes, token_bytes: dict[int, bytes]) -> str:
    ids = np.frombuffer(packed, "<u4").tolist()
    return b"".join(map(token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode(text: Column, vocabulary_json: str, kept: int = KEPT) -> Column:
    """Column of packed ids (binary); a NULL or empty text has none.

    A smaller number ``kept`` of remembered words takes less memory and more time.
    """
    keep_batches_small()

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary_json, kept)
        for texts in batches:
            yield pa.array((encoder.encode(t.as_py()) for t in texts), pa.binary())

    return ids(text)


def decode(ids: Column, vocabulary_json: str) -> Column:
    """Column of texts for packed ids, special strings included; NULL stays NULL.

    Bytes that are not valid UTF-8 come back as replacement characters.
    """
    keep_batches_small()

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table_ = _token_bytes(vocabulary_json)
        for packed in batches:
            yield pa.array((None if p is None else decode_ids(p, table_) for p in packed.to_pylist()), pa.string())

    return texts(ids)


def round_trip(text: Column, vocabulary_json: str) -> Column:
    """Struct of a text's packed ``ids`` and the text ``decoded`` from them, by one Python worker."""
    keep_batches_small()
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, table_ = _encoder(vocabulary_json), _token_bytes(vocabulary_json)
        for texts in batches:
            ids = [encoder.encode(t.as_py()) for t in texts]
            yield pa.array(({"ids": i, "decoded": decode_ids(i, table_)} for i in ids), kind)

    return both(text)


def encode_documents(docs: DataFrame, vocabulary_json: str, kept: int = KEPT) -> DataFrame:
    """``docs`` with packed ``ids`` (a column of that name is replaced)."""
    return docs.withColumn("ids", encode(F.col("text"), vocabulary_json, kept))


def document_round_trip(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = table(spark, folder, "documents")
    both = docs.select("doc_id", round_trip(F.col("text"), load_vocabulary(vocabulary)).alias("r"))
    return both.select(
        "doc_id",
        (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("r.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("r.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
