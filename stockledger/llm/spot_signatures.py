"""Fingerprints of texts from the words that follow common ones.

After every common word ("the", "und", "que") the next content words form a
chain, and the set of a text's chains is its fingerprint (SpotSigs; Theobald
et al., 2008).  Menus, tables and other text without common words add little
to it.  Two fingerprints are compared by the Jaccard similarity of their sets.
Sets fall into classes by their length, wide enough that sets of classes that
do not touch are too unlike to be worth comparing.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, stored, table

# Frequent articles, pronouns, prepositions, conjunctions and forms of "be" and "have".
COMMON_WORDS = frozenset(
    """
    a an and are as at be by for from has he in is it not of on or she that the they this to was we were which with you
    als auch auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von war wir zu
    au aux ce dans des du elle en est et il je la le les ne nous par pas pour que qui sur un une
    como con de del el ella en es la las lo los más no para pero por que se sin su un una y
    """.split()
)
CHAIN = 2  # content words in a chain
LEAST = 0.01  # a smaller similarity counts as none
_WORD = re.compile(r"[^\W\d_]+")


def signatures(text: str) -> np.ndarray:
    """Sorted distinct 24-bit hashes of the chains in ``text``; none for an empty text.

    The start of a text counts as a common word, so short texts have a chain
    too.  A chain at the end may be shorter.  A text without content words is
    one chain as a whole.
    """
    if not text:
        return np.empty(0, np.uint32)
    content: list[str] = []
    anchors = [0]  # how many content words stand before each common word
    for word in _WORD.findall(text.lower()):
        if word in COMMON_WORDS:
            anchors.append(len(content))
        else:
            content.append(word)
    chains = {" ".join(content[i : i + CHAIN]) for i in set(anchors) if i < len(content)} or {text}
    hashes = (xxhash.xxh32_intdigest(c.encode("utf-8", "surrogatepass")) >> 8 for c in chains)
    return np.unique(np.fromiter(hashes, np.uint32, len(chains)))


def length_class(size: int, least: float = LEAST) -> int:
    """Class of a set's length; sets two classes apart are less than ``least`` alike."""
    return int(math.log(size) / -math.log(least)) if size else -2


def likeness(a: np.ndarray, b: np.ndarray, least: float = LEAST) -> float:
    """Jaccard similarity of two sorted sets, or 0 if it is below ``least``; two empty sets are alike."""
    if not len(a) and not len(b):
        return 1.0
    if abs(length_class(len(a), least) - length_class(len(b), least)) > 1 or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def packed(found: np.ndarray) -> bytes:
    """A fingerprint in bytes: the whole set, three bytes a chain."""
    return found.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()


def spliced(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of the ``following`` one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> dict:
    edited = spliced(text, following)
    changed = signatures(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": packed(own),
        "edited_fingerprint": packed(changed),
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, next_own),
    }


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.binary()),
        ("edited_fingerprint", pa.binary()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)
_STREAMED = pa.schema([*_RESULT, ("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])
_DDL = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the one after it.

    The last row comes out with its text, still to be compared with the first
    of the next partition, whose text comes in a row of its own.
    """
    part = TaskContext.get().partitionId()
    before = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            text = text.as_py() or ""
            row = (doc_id.as_py(), text, signatures(text))
            rows.append({"part": part, "first_text": text} if before is None else _compared(*before, *row[1:]))
            before = row
        yield pa.RecordBatch.from_pylist(rows, _STREAMED)
    if before is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "doc_id": before[0], "last_text": before[1]}], _STREAMED)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            own, following = signatures(r["last_text"]), r["first_text"]
            rows.append(_compared(r["doc_id"], r["last_text"], own, following, signatures(following)))
        yield pa.RecordBatch.from_pylist(rows, _RESULT)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare it with both that copy and the next text.

    Texts are in ascending order of ``doc_id`` (NULL first; rows that share an id
    by a hash of their text), and the first follows the last.  The copy's second half is the start of
    the next text.  A fingerprint lists its chains in base 64, four letters each.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, one row per input row.  A
    NULL text counts as empty.
    """
    keep_batches_small()
    order = [F.col("doc_id"), F.xxhash64("text")]
    in_order = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(in_order.mapInArrow(_neighbours, f"{_DDL}, part int, first_text string, last_text string"))
    first, last = found.filter("first_text is not null"), found.filter("last_text is not null")
    # One number per partition reaches the driver; texts do not.
    parts = sorted(r.part for r in first.select("part").collect())
    after = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    edges = last.select("doc_id", "last_text", "part").join(after, "part").join(first.select(F.col("part").alias("next"), "first_text"), "next")
    rows = found.filter("part is null").select(_RESULT.names).union(edges.mapInArrow(_across, _DDL))
    return rows.withColumns({c: F.base64(c) for c in ("fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    return compare_with_next(table(spark, folder, "documents"))
