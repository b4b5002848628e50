"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic rows too, so it cannot stand in for clean text.
The classifier therefore minimizes the non-negative risk of Kiryo et al. (2017):
the loss of unlabelled rows taken as clean, less the share that the toxic rows
among them cause by the class prior, and never below zero.

Features are the words of a text and their first five and seven letters, so
that inflected forms count as well.  Only features are kept that occur
in several toxic examples and mostly in toxic text.  Training runs on the driver over two samples whose
expected size is ``sample`` rows each; prior and scores cover all rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import keep_batches_small, table

SAMPLE = 4_000  # expected training rows from each of the two groups
TEXTS = 8  # toxic examples that hold a feature, at least; fewer, down to 2, where there are few examples
TELLS = 0.8  # share of toxic rows among all that hold a feature, by the class prior
_KEPT_TOKENS = 100_000
_WORD = re.compile(r"[^\W\d_]+")


class _TokenFeatures(dict):
    """Features of a blank-separated token: its words and their first five and seven letters."""

    def __init__(self, chosen: dict[int, int] | None = None):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= _KEPT_TOKENS:
            self.clear()
        found = set()
        for word in _WORD.findall(token.lower()):
            parts = (word, f"{word[:5]}-", f"{word[:7]}-")
            found.update(zlib.crc32(p.encode("utf-8", "replace")) for p in parts)
        if self.chosen is not None:
            found = {self.chosen[f] for f in found if f in self.chosen}
        features = self[token] = tuple(found)
        return features

    def of(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, set((text or "").split())))


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # checksum of the feature that each weight is for
    weights: np.ndarray
    bias: float


def _feature_rows(texts: DataFrame) -> list[np.ndarray]:
    keep_batches_small()

    @F.arrow_udf("binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _TokenFeatures()
        for batch in batches:
            yield pa.array((np.fromiter(known.of(t.as_py()), "<u4").tobytes() for t in batch), pa.binary())

    rows = texts.select(features(F.col("text")).alias("f")).toLocalIterator()
    return [np.frombuffer(bytes(r.f), "<u4") for r in rows]


def _without_copies(rows: list[np.ndarray]) -> list[np.ndarray]:
    """Rows whose four lowest and four highest features no earlier row has.

    Copies of one toxic text would make its chance words look telling.
    """
    seen, kept = set(), []
    for row in rows:
        ordered = np.sort(row)
        ends = {("low", *ordered[:4].tolist()), ("high", *ordered[-4:].tolist())}
        if not ends & seen:
            kept.append(row)
        seen |= ends
    return kept


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_positive_unlabelled(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000, rate: float = 0.1, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model under the non-negative risk (Adam, full batches).

    The bias stays at the class prior or below: a text without any telling
    feature is no likelier to be toxic than the average one.
    """
    add_one = lambda x: np.hstack([x, np.ones((len(x), 1), x.dtype)])
    p, u = add_one(toxic), add_one(unlabelled)
    w = np.zeros(p.shape[1])
    w[-1] = most = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        if clean_risk >= 0:
            slope = clean_slope - prior * (p.T @ _sigmoid(-zp)) / len(p)
        else:  # overfitted: step back until the risk of clean rows is no longer negative
            slope = -clean_slope
        slope = slope + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        w[-1] = min(w[-1], most)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    Rows labelled 1 are the toxic examples; all others are unlabelled text.
    Labels of 0 serve to estimate the class prior alone.  Without toxic
    examples every score is near 0.  Rows with a NULL ``doc_id`` are not learned from.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = docs.filter("doc_id is not null").select("doc_id").join(marks, "doc_id", "left")
    n = marked.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("toxic").alias("labelled"), F.count("*").alias("all")).first()
    if not n.toxic:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -20.0)
    prior = min(n.toxic / n.labelled, 0.99)
    of_toxic, of_rest = (min(1.0, sample / max(1, x)) for x in (n.toxic, n["all"] - n.toxic))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    is_toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    # Drawn by id first: a few thousand ids, whatever the size of the corpus, then find their texts in one scan.
    texts = lambda ids: docs.select("doc_id", "text").join(F.broadcast(ids.select("doc_id").distinct()), "doc_id")
    p = _without_copies(_feature_rows(texts(marked.filter(is_toxic & (draw < of_toxic)))))
    u = _without_copies(_feature_rows(texts(marked.filter(~is_toxic & (draw < of_rest)))))
    together = lambda rows: np.concatenate([*rows, np.empty(0, np.uint32)])
    telling, in_toxic = np.unique(together(p), return_counts=True)
    common = in_toxic >= min(TEXTS, max(2, len(p) // 8))
    telling, in_toxic = telling[common], in_toxic[common] / max(1, len(p))
    found = together(u)
    found = found[np.isin(found, telling)]
    in_rest = np.bincount(np.searchsorted(telling, found), minlength=len(telling)) / max(1, len(u))
    confirmed = n.toxic / n["all"]
    telling = telling[prior * in_toxic > TELLS * (confirmed * in_toxic + (1 - confirmed) * in_rest)]

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        m = np.zeros((len(rows), len(telling)), np.float32)
        for i, row in enumerate(rows):
            m[i, np.searchsorted(telling, row[np.isin(row, telling)])] = 1
        return m

    toxic, rest = matrix(p), matrix(u)
    if not len(rest):
        rest = toxic
    # The risk takes unlabelled text as drawn from all rows, so the confirmed toxic ones come back in proportion.
    back = round(len(rest) * n.toxic / max(1, n["all"] - n.toxic))
    rest = np.vstack([rest, toxic[np.arange(back) % len(toxic)]])
    weights, bias = fit_positive_unlabelled(toxic, rest, prior)
    return ToxicityModel(telling, weights, bias)


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; NULL and empty texts get the model's base score."""
    keep_batches_small()

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _TokenFeatures({int(f): i for i, f in enumerate(model.features)})
        for texts in batches:
            logits = [model.bias + sum(model.weights[i] for i in sorted(known.of(t.as_py()))) for t in texts]
            yield pa.array(_sigmoid(np.array(logits, float)))

    return scores(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from the rows that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs.filter(~held_out(F.col("doc_id"))), table(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that a model learned from ``labels`` does not find toxic."""
    return docs.filter(score(F.col("text"), train(docs, labels)) < 0.5)
