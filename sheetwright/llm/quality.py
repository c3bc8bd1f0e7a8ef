"""Text quality from pairwise preferences: a Bradley-Terry model over surface features."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import batch_of, cut, text_of

#: Scores of this much or more count as good.
GOOD = 0.7
#: How many labelled texts a task learns from.
TEXTS_A_TASK = 20_000
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:!?"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)
FEATURES = (
    "length", "repeats", "distinct", "top word", "word length", "upper case", "digits", "symbols", "stops",
    "words of symbols", "line length", "shortest texts",
)


def features(text: bytes) -> list[float]:
    """Numbers of about 0 to 1 that tell prose from junk, over the whole text; see ``FEATURES``."""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [0.0] * len(FEATURES)

    def share(chars: bytes) -> float:
        return (size - len(text.translate(None, chars))) / size

    counts = Counter(words)
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    bare = sum(k for w, k in counts.items() if not w.translate(None, SYMBOLS + STOPS)) / n
    return [
        math.log1p(n) / 10, same, len(counts) / n, max(counts.values()) / n, min(1.0, size / n / 20),
        share(UPPER), share(DIGITS), share(SYMBOLS), share(STOPS),
        bare, min(1.0, n / (text.count(b"\n") + 1) / 100), float(n < 4),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the (expanded) features, and the raw score from which a text counts as good."""

    weights: np.ndarray
    threshold: float

    def score(self, raw: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, ``GOOD`` at the threshold."""
        margin = _expand(raw) @ self.weights - self.threshold + math.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _expand(raw: np.ndarray) -> np.ndarray:
    """Features with their roots, which tell a little junk from none, and their squares."""
    return np.hstack([raw, np.sqrt(raw), raw * raw])


def measured(docs: DataFrame, key: str) -> DataFrame:
    """``key`` and the ``features`` of the whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(features(t.as_buffer().to_pybytes()),) for t in batch["text"]]
            yield batch_of((key, batch[key]), found, {"features": pa.list_(pa.float64())})

    own = docs.select(F.col(key).cast("bigint").alias(key), text_of().alias("text"))
    return own.mapInArrow(rows, f"{key} bigint, features array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return _expand(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES)))


def train(labelled: DataFrame) -> QualityModel:
    """Learn from ``text`` and a 0/1 ``quality``, as :func:`fit` does."""
    return fit(measured(labelled.where("quality in (0, 1)"), "quality"))


def fit(rows: DataFrame, partners: int = 5, penalty: float = 1e-4) -> QualityModel:
    """Learn from all ``rows``, which have the ``features`` of a text and its 0/1 ``quality``; other labels are left out.

    Every text is compared with ``partners`` random ones of the other label, and good texts are preferred to bad ones.
    Newton's method fits the logistic loss of their feature differences; each task adds up its own
    pairs, and only the sums leave it. The threshold is the quantile of all training scores that the share of bad
    texts gives. Without labels of both kinds every text scores ``GOOD``.
    """
    rows = rows.where("quality in (0, 1)").select("features", F.col("quality").cast("int").alias("quality"))
    total = rows.count()
    # Dealt at random, so that both labels meet in every task.
    rows = cut(rows.repartition(max(1, total // TEXTS_A_TASK)))
    bad = rows.where("quality = 0").count()
    size = 3 * len(FEATURES)
    if not 0 < bad < total:
        return QualityModel(np.zeros(size), 0.0)
    w = np.zeros(size)
    for _ in range(12):
        sums = rows.mapInArrow(_slopes(w, partners), "pos int, value double").groupBy("pos").agg(F.sum("value")).collect()
        flat = np.zeros(size * (size + 1) + 1)
        for pos, value in sums:
            flat[pos] = value
        pairs = max(flat[-1], 1.0)
        slope = flat[:size] / pairs - penalty * w
        bend = flat[size:-1].reshape(size, size) / pairs + penalty * np.eye(size)
        w = w + np.linalg.solve(bend, slope)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(batch["features"]) @ w)], ["raw"])

    raw, share = rows.mapInArrow(scored, "raw double"), bad / total
    low = raw.agg(F.percentile_approx("raw", F.lit(share), F.lit(100_000))).first()[0]
    high = raw.where(F.col("raw") > low).agg(F.min("raw")).first()[0]
    return QualityModel(w, low if high is None else low + (1 - share) * (high - low))


def _slopes(w: np.ndarray, partners: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the pairs of a task, by position: the loss's slope, its second derivatives, and the number of pairs."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, flat = np.random.default_rng(0), np.zeros(len(w) * (len(w) + 1) + 1)
        # A task's rows are taken together, as a batch alone may hold only one label.
        parts = [(_matrix(batch["features"]), batch["quality"].to_numpy()) for batch in batches]
        x, label = (np.concatenate(part) for part in zip(*parts, strict=True)) if parts else (np.zeros((0, len(w))), np.zeros(0))
        good, bad = x[label == 1], x[label == 0]
        for _ in range(partners if len(good) and len(bad) else 0):
            for gap in (good - bad[rng.integers(len(bad), size=len(good))], good[rng.integers(len(good), size=len(bad))] - bad):
                p = 1 / (1 + np.exp(np.clip(gap @ w, -500, 500)))
                flat += np.concatenate([gap.T @ p, ((gap * (p * (1 - p))[:, None]).T @ gap).ravel(), [len(gap)]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["pos", "value"])

    return summed


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1 and higher for better texts, one row per input row.

    Null and empty texts are scored like any others, as texts without words. Other columns are ignored.
    """
    return score_measured(measured(docs, "doc_id"), model)


def score_measured(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of texts whose ``features`` are known."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(raw))], ["doc_id", "score"])

    return rows.select("doc_id", "features").mapInArrow(scored, "doc_id bigint, score double")
