"""Language identification with spans for texts that mix languages.

The script of a word narrows the languages it may belong to.  Among these it
is scored by its letter triples, and a Viterbi pass over the words finds the
labelling with the best total, where every change of language costs
``SWITCH``.  A text's language is the one of most of its letters.

Triple counts come from an expected ``SAMPLE`` labelled documents a language,
chosen by a hash of their ids, and are summed by Spark.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, table

SAMPLE = 1_000
SWITCH = 12.0  # cost of a change of language, in nats
BUCKETS = 1 << 16
RARE = 0.01  # share of a language's letters below which it doesn't use a script
_KEPT_WORDS = 150_000
_WORDS_AT_ONCE = 10_000
_WORD = re.compile(r"[^\W\d_]+")

# First code point of each stretch of letters and its script.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
)
_STARTS = [start for start, _ in SCRIPT_RANGES]


def script(word: str) -> str:
    return SCRIPT_RANGES[bisect_right(_STARTS, ord(word[0])) - 1][1]


class _Buckets(dict):
    """Buckets by letter triple, computed on first use."""

    def __missing__(self, triple: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        bucket = self[triple] = zlib.crc32(triple.encode("utf-8", "replace")) % BUCKETS
        return bucket


_buckets = _Buckets()


def _triples(word: str) -> list[int]:
    text = f"^{word.lower()}$"
    return [_buckets[text[i : i + 3]] for i in range(len(text) - 2)]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_share: np.ndarray  # languages x BUCKETS
    scripts: dict[str, tuple[int, ...]]  # languages that use a script


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs`` with ``doc_id``, ``text`` and ``lang``; rows without a text or label don't count.

    Without any such row the model knows no language and finds every text ``und``.
    """
    labelled = docs.filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.empty((0, BUCKETS)), {})
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = labelled.filter(draw < F.element_at(share, F.col("lang"))).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for word, n in Counter(_WORD.findall(text)).items():
                    found[lang, script(word), -1] += n * len(word)
                    for t in _triples(word):
                        found[lang, "", t] += n
            lang, kind, bucket = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(kind, pa.string()), pa.array(bucket, pa.int32()), pa.array(list(found.values()), pa.int64())],
                ["lang", "script", "bucket", "n"],
            )

    counts = chosen.mapInArrow(count, "lang string, script string, bucket int, n long")
    languages = tuple(sorted(sizes))
    table_ = np.full((len(languages), BUCKETS), 0.1)
    letters: dict[str, dict[int, int]] = {}
    for r in counts.groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).collect():
        i = languages.index(r.lang)
        if r.bucket >= 0:
            table_[i, r.bucket] += r.n
        else:
            letters.setdefault(r.script, {})[i] = r.n
    total = Counter()
    for by in letters.values():
        total.update(by)
    scripts = {s: tuple(i for i, n in by.items() if n >= RARE * total[i]) for s, by in letters.items()}
    log_share = np.log(table_ / table_.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_share, {s: by for s, by in scripts.items() if by})


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word that maximizes the scores less ``switch`` per change."""
    leader = int(scores.sum(axis=0).argmax())
    ahead = np.cumsum(scores - scores[:, [leader]], axis=0)
    ahead = np.vstack([np.zeros(scores.shape[1]), ahead])
    # No stretch gains half a switch in another language: one language is the best labelling.
    if (ahead - np.minimum.accumulate(ahead, axis=0)).max() <= switch / 2:
        return np.full(len(scores), leader)
    total, back = scores[0].tolist(), []
    stay = list(range(len(total)))
    for row in scores[1:].tolist():
        top = max(total)
        at, other = total.index(top), top - switch
        back.append([i if t >= other else at for i, t in zip(stay, total)])
        total = [(t if t >= other else other) + s for t, s in zip(total, row)]
    path = [total.index(max(total))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


class LanguageSpans:
    """Labels texts with a model; remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._log_share = np.ascontiguousarray(model.log_share.T)
        self._kinds = {kind: i for i, kind in enumerate(model.scripts, 1)}
        self._barred = np.zeros((len(self._kinds) + 1, len(model.languages)))  # row 0: scripts not seen in training
        for kind, i in self._kinds.items():
            self._barred[i] = -1e3
            self._barred[i, list(model.scripts[kind])] = 0.0
        self._start_afresh()

    def _start_afresh(self) -> None:
        self._place: dict[str, int] = {}
        self._scores = np.empty((1024, len(self.model.languages)))

    def _score(self, words: tuple[str, ...]) -> None:
        """Add the scores of words not seen before."""
        n = len(self._place)
        end = n + len(words)
        if end > len(self._scores):
            more = np.empty((max(end, 2 * n) - n, self._scores.shape[1]))
            self._scores = np.vstack([self._scores[:n], more])
        triples = [_triples(w) for w in words]
        starts = np.cumsum([0, *map(len, triples[:-1])])
        by_triple = self._log_share[list(chain.from_iterable(triples))]
        kinds = [self._kinds.get(script(w), 0) for w in words]
        self._scores[n:end] = np.add.reduceat(by_triple, starts) + self._barred[kinds]
        self._place.update(zip(words, range(n, end)))

    def label(self, text: str | None) -> tuple[str, float, list[tuple[int, int, str]]]:
        """Language, its share of the letters, and spans as (start, end, language)."""
        if len(self._place) >= _KEPT_WORDS:
            self._start_afresh()
        words = _WORD.findall(text or "")
        # The pattern also takes signs such as ½ and Ⅷ, which are no letters.
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return "und", 0.0, []
        place = self._place
        for new in batched(set(words).difference(place), _WORDS_AT_ONCE):
            self._score(new)
        path = best_path(self._scores[list(map(place.__getitem__, words))])
        sizes = np.fromiter(map(len, words), float, len(words))
        letters = np.bincount(path, sizes, len(self.model.languages))
        winner = int(letters.argmax())
        names = self.model.languages
        changes = np.flatnonzero(np.diff(path)) + 1
        if not len(changes):
            spans = [(0, len(text), names[winner])]
        else:
            starts = [m.start() for m in _WORD.finditer(text)]
            cuts = [0, *(starts[i] for i in changes), len(text)]
            spans = [(a, b, names[path[i]]) for a, b, i in zip(cuts, cuts[1:], [0, *changes])]
        return names[winner], float(letters[winner] / sizes.sum()), spans


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (its share of the letters) and ``spans`` over code points.

    A text that is NULL or has no letter is ``und`` with score 0 and no spans.
    """
    kind = pa.struct(
        [("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))]
    )
    keep_batches_small()

    @F.arrow_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = LanguageSpans(model)
        for texts in batches:
            rows = []
            for t in texts:
                lang, score, spans = labeller.label(t.as_py())
                rows.append({"lang": lang, "score": score, "spans": [{"start": a, "end": b, "lang": x} for a, b, x in spans]})
            yield pa.array(rows, kind)

    return labels(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out (one in four by checksum)."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
