"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places between its units (words of ASCII letters and
single other characters) into prefix, middle and suffix, and the middle moves
to the end.  The cuts are given as numbers of units; an indexable skip list
finds where they lie in the text.  Each of its lanes skips over more units
than the one below, and knows for every step how many units and how many code
points it passes, so a cut is found by walking down from the sparsest lane.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SPACING = 8  # a lane keeps about one in so many steps of the lane below


def unit_starts(text: str) -> np.ndarray:
    """Where the units of ``text`` begin, in code points, with the text's length at the end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (points | 32) - np.uint32(97) < 26
    begins = np.ones(len(points) + 1, bool)
    begins[1:-1] = ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


@lru_cache(maxsize=32)
def _heights(n: int) -> np.ndarray:
    """In how many lanes above the lowest each of ``n`` steps ends."""
    return np.random.default_rng(5).geometric(1 - 1 / _SPACING, n).astype(np.int8) - 1


class SkipList:
    """Finds the code point at which the unit of a given rank begins."""

    def __init__(self, starts: np.ndarray):
        size = len(starts)
        heights = _heights(1 << max(10, size.bit_length()))[:size]
        nodes, below = np.arange(size), None
        self.lanes = []  # sparsest last: units and code points passed by each step, and each node's place in the lane below
        while below is None or len(nodes) > 2:
            self.lanes.append((np.diff(nodes), np.diff(starts[nodes]), below))
            stays = heights[nodes] >= len(self.lanes)
            stays[[0, -1]] = True
            below = np.flatnonzero(stays)
            if len(below) == len(nodes):
                break
            nodes = nodes[below]

    def find(self, rank: int) -> int:
        at = units = points = 0
        for unit_widths, point_widths, below in reversed(self.lanes):
            while at < len(unit_widths) and units + unit_widths[at] <= rank:
                units += int(unit_widths[at])
                points += int(point_widths[at])
                at += 1
            if below is not None:
                at = int(below[at])
        return points


def cut_text(text: str, digits: str, plain_percent: int, suffix_first_percent: int) -> dict:
    """``text`` rearranged as the first 32 hexadecimal ``digits`` decide."""
    starts = unit_starts(text)
    n = len(starts) - 1
    first, second, form, order = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    marked = any(m in text for m in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or form % 100 >= 100 - plain_percent:
        return {"n_units": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    units = SkipList(starts)
    a, b = map(units.find, sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return {"n_units": n, "form": form, "prefix_chars": a, "middle_chars": b - a, "output": output}


_KIND = pa.struct(
    [("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with their texts rearranged in ``output``, and how: ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is, which also holds for empty texts and
    those that contain one of the marks.  A NULL text counts as empty.  Seed and
    ``doc_id`` alone decide on cuts and form, so reruns agree and rows that share an
    id are cut alike; a NULL id counts as an empty one.  Columns of the five
    names are replaced.
    """
    keep_batches_small()

    @F.arrow_udf("n_units long, form string, prefix_chars long, middle_chars long, output string")
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digits in batches:
            yield pa.array(
                (cut_text(t.as_py() or "", d.as_py(), plain_percent, suffix_first_percent) for t, d in zip(texts, digits)), _KIND
            )

    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    added = [f.name for f in _KIND]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    cut = docs.select(*kept, rearranged(F.col("text"), digits).alias("_cut"))
    return cut.select(*kept, *(F.col(f"_cut.{name}").alias(name) for name in added))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def documents_with_moved_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with digests of the rearranged and of the restored text."""
    cut = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
