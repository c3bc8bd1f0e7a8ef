"""Toxic passages: maximum-scoring runs of words whose log-odds a labelled corpus gives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import batch_of, text_of

WORD = re.compile(r"\w+")
#: A word also counts through its beginnings of these lengths, so unseen endings of a known stem are recognised.
STEMS = (6, 5, 4)
#: Documents that score this much or more are toxic.
TOXIC = 0.7
#: Words whose weight a task remembers before it starts anew; bounds its memory.
MEMO = 500_000
PASSAGES = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling words and stems, and how fast high run scores get rare by chance.

    ``drift`` is what every word costs, so that runs of neutral words lose. By chance, the number of runs
    that score ``s`` or more falls as ``exp(-decay * s)``.
    """

    weights: dict[str, float]
    drift: float
    decay: float = 1.0

    def weight(self, word: str) -> float:
        """The log-odds of a word: its own, else those of its longest known stem, else 0."""
        found = self.weights.get(word)
        for n in STEMS:
            if found is None and len(word) > n:
                found = self.weights.get(word[:n] + "*")
        return found or 0.0


def terms(word: str) -> list[str]:
    """A word and its stems, which are marked with ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def maximal_runs(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring runs, in one pass over the words of positive weight.

    ``hits`` holds the position and weight of these words in order; each word in
    between, like each hit, costs ``drift``. Returns first position, position
    after the last, and score. No run can be lengthened or shortened for
    a higher score, and none overlap.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, previous lower start
    total, at = 0.0, 0
    for i, weight in hits:
        start, end = i, i + 1
        left = total - drift * (i - at)
        total = right = left + weight - drift
        at = end
        if right <= left:
            continue
        k = len(kept) - 1
        while True:
            while k >= 0 and kept[k][2] >= left:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= right:
                kept.append((start, end, left, right, k))
                break
            start, left, before = kept[k][0], kept[k][2], kept[k][4]
            del kept[k:]
            k = before
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def count_terms(labelled: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word and stem occurs; takes ``text`` and a 0/1 ``toxic``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                counts[toxic].update({t for w in set(WORD.findall(text.lower())) for t in terms(w)})
            for toxic, found in enumerate(counts):
                both = [pa.array(found.values(), pa.int64()), pa.nulls(len(found), pa.int64()).fill_null(0)]
                columns = [pa.array(found.keys(), pa.string()), *(both[::-1] if toxic else both)]
                yield pa.RecordBatch.from_arrays(columns, ["term", "other", "toxic"])

    own = labelled.select(text_of().alias("text"), F.col("toxic").cast("int").alias("toxic"))
    counts = own.mapInArrow(counted, "term string, other bigint, toxic bigint")
    return counts.groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def log_odds(counts: DataFrame, prior: float, other: int, toxic: int) -> DataFrame:
    """Log-odds of each term between toxic and other texts, and its z-score.

    The Dirichlet prior spreads ``prior`` pseudo-counts over the terms as the whole
    corpus does, and at least half a count on each, which pulls rare terms towards
    no difference. ``other`` and ``toxic`` are the column totals.
    """
    share = 0.5 + prior * (F.col("other") + F.col("toxic")) / (other + toxic)
    a, b = F.col("toxic") + share, F.col("other") + share
    odds = F.log(a / (toxic + prior - a)) - F.log(b / (other + prior - b))
    return counts.withColumn("odds", odds).withColumn("z", F.col("odds") / F.sqrt(1 / a + 1 / b))


def train(
    labelled: DataFrame, prior: float = 1000.0, least_z: float = 3.5, least_odds: float = 2.5, terms_kept: int = 50_000
) -> ToxicityModel:
    """Learn a model from all rows of ``labelled``, which has ``text`` and a 0/1 ``toxic``.

    Rows with another label, or none, are left out. A term is telling if its z-score reaches ``least_z`` and its
    log-odds ``least_odds``; ``terms_kept`` bounds the size of the model, keeping the most telling.
    Without labels of both kinds the model knows no toxic word and scores 0 everywhere.
    """
    labelled = labelled.where("toxic in (0, 1)")
    counts = count_terms(labelled).persist()
    other, toxic = counts.agg(F.sum("other"), F.sum("toxic")).first()
    if not other or not toxic:
        counts.unpersist()
        return ToxicityModel({}, 1.0)
    telling = log_odds(counts, prior, other, toxic).where((F.col("z") >= least_z) & (F.col("odds") >= least_odds))
    found = telling.orderBy(F.desc("z"), "term").limit(terms_kept).select("term", "odds", "other", "toxic").collect()
    counts.unpersist()
    weights = {r["term"]: r["odds"] for r in found}
    drift = 1.0
    background = [((r["other"] + 0.5) / other, r["odds"]) for r in found if "*" not in r["term"]]
    return ToxicityModel(weights, drift, decay(background, drift))


def decay(background: list[tuple[float, float]], drift: float) -> float:
    """The positive root x of sum(p * exp(x * score)) = 1 over the words of texts that aren't toxic.

    ``background`` lists the share and weight of telling words; all the rest score ``-drift``.
    """
    rest = max(0.0, 1 - sum(p for p, _ in background))

    def excess(x: float) -> float:
        return sum(p * math.exp(x * (w - drift)) for p, w in background) + rest * math.exp(-x * drift) - 1

    low, high = 0.0, 1.0
    while high < 16 and excess(high) < 0:
        low, high = high, 2 * high
    low = low or 1e-3
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if excess(mid) > 0 else (mid, high)
    return high


def fit_scale(found: DataFrame, labels: DataFrame) -> float:
    """Calibrate: how many runs of evidence 0 or more a text holds by chance.

    ``found`` is a result of :func:`find_passages`, ``labels`` has ``doc_id`` and a 0/1 ``toxic``. ``TOXIC`` is set
    where labelled texts are told apart best; only a histogram of their evidence leaves the executors.
    """
    step = 0.25
    known = found.where("evidence is not null").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    bins = known.groupBy("toxic", F.floor(F.col("evidence") / step).cast("int").alias("bin")).count().collect()
    toxic, other = ({r["bin"]: r["count"] for r in bins if r["toxic"] == k} for k in (1, 0))
    if not toxic:
        return 1.0
    edges = range(min([*toxic, *other]), max([*toxic, *other]) + 2)
    wrong = [sum(n for b, n in toxic.items() if b < e) + sum(n for b, n in other.items() if b >= e) for e in edges]
    best = [e for e, n in zip(edges, wrong, strict=True) if n == min(wrong)]
    # Between equally good edges the one a third of the way up leaves room for weaker passages than were seen.
    return -math.log(TOXIC) * math.exp(step * best[len(best) // 3])


def find_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Find all maximal runs of toxic words in every whole text.

    Returns ``doc_id``, ``n_words``, ``passages`` (start and end in code points, and how far the run stands out from what
    a text of this length holds by chance) and ``evidence``, all runs taken together; it is null without a run. One row per
    input row. Null and empty texts have no run, repeated rows give repeated rows, and other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, float] = {}
        for batch in batches:
            yield batch_of(("doc_id", batch["doc_id"]), [_runs(t.as_py(), model, memo) for t in batch["text"]], types)

    run = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    types = {"n_words": pa.int64(), "passages": pa.list_(run), "evidence": pa.float64()}
    own = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    return own.mapInArrow(scored, f"doc_id bigint, n_words bigint, passages {PASSAGES}, evidence double")


def _runs(text: str, model: ToxicityModel, memo: dict[str, float]) -> tuple[int, list[dict], float | None]:
    words = WORD.findall(text.lower())
    if len(memo) > MEMO:
        memo.clear()
    for w in set(words).difference(memo):
        memo[w] = model.weight(w)
    runs = maximal_runs([(i, weight) for i, w in enumerate(words) if (weight := memo[w])], model.drift)
    if not runs:
        return len(words), [], None
    scores = [model.decay * s - math.log(len(words)) for *_, s in runs]
    top = max(scores)
    places = [m.span() for m in WORD.finditer(text)]
    if len(places) != len(words):  # lower-casing can add marks that split a word
        places = [m.span() for m in WORD.finditer(text.lower())]
    passages = [
        {"start": places[a][0], "end": places[b - 1][1], "score": s} for (a, b, _), s in zip(runs, scores, strict=True)
    ]
    return len(words), passages, top + math.log(sum(math.exp(s - top) for s in scores))


def rate(found: DataFrame, scale: float) -> DataFrame:
    """``doc_id``, ``score`` and significant ``passages`` of each row of :func:`find_passages`.

    The score, from 0 to 1, is the chance that a text of this length with ordinary words holds no such
    runs, by the extreme-value law with the ``scale`` of :func:`fit_scale`. A passage is significant if it reaches ``TOXIC`` alone.
    """
    chance = lambda x: F.exp(-F.lit(scale) * F.exp(-F.greatest(F.least(x, F.lit(600.0)), F.lit(-600.0))))
    return found.select(
        "doc_id",
        F.when(F.col("evidence").isNull(), 0.0).otherwise(chance(F.col("evidence"))).alias("score"),
        F.filter("passages", lambda p: chance(p["score"]) >= TOXIC).alias("passages"),
    )
