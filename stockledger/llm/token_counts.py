"""Token counts of texts under a byte-level BPE vocabulary, without building the ids.

Most words of a text are single tokens.  Which vocabulary strings come out of
the merges as one token is proven once, on the driver; a pre-token among them
counts as one, and only the others are merged.  The proven set is as large as
the vocabulary at most, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, table
from stockledger.llm.vocabulary import KEPT_PIECES, Vocabulary, load_vocabulary, pieces


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """Vocabulary strings that encode, taken alone, as a single token."""
    return frozenset(t for t in vocabulary.ids if vocabulary.merged(t) == [t])


class _PieceCounts(dict):
    """Number of tokens by piece, computed on first use."""

    def __init__(self, vocabulary: Vocabulary, whole: frozenset[str]):
        super().__init__()
        self.vocabulary, self.whole = vocabulary, whole

    def __missing__(self, piece: str) -> int:
        if len(self) >= KEPT_PIECES:
            self.clear()
        words = self.vocabulary.pre_tokens(piece)
        n = self[piece] = sum(1 if w in self.whole else len(self.vocabulary.merged(w)) for w in words)
        return n


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary, whole: frozenset[str]):
        self._vocabulary = vocabulary
        self._counts = _PieceCounts(vocabulary, whole)

    def count(self, text: str | None) -> int:
        return sum(
            1 if special else sum(map(self._counts.__getitem__, pieces(part)))
            for part, special in self._vocabulary.plain_and_special(text or "")
        )


@lru_cache(maxsize=1)
def _counter(vocabulary_json: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(Vocabulary(vocabulary_json), whole)


def count_tokens(text: Column, vocabulary_json: str) -> Column:
    """Column of token counts (long); a NULL or empty text has 0 tokens.

    Special strings inside a text count as one token each, as the vocabulary's
    own library does by default; none is added at the ends.
    """
    whole = whole_tokens(Vocabulary(vocabulary_json))
    keep_batches_small()

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary_json, whole)
        for texts in batches:
            yield pa.array((counter.count(t.as_py()) for t in texts), pa.int64())

    return counts(text)


def document_token_counts(
    spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json", limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    docs = table(spark, folder, "documents")
    n_tokens = count_tokens(F.col("text"), load_vocabulary(vocabulary))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
