"""Group the spelling variants of a corpus: words one edit apart, found through words reduced to a few symbols."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import cut

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Base of the hashes of reduced words, odd so that it can be divided by modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Hashes that a task works out at once; bounds its memory.
MOST_HASHES = 1 << 21


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of every whole text, with A-Z as a-z; null texts have none."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return words.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITALS, SMALL)))


def count_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of enough letters and occurrences."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def reduced(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and their letters hashed to symbols from 1 to ``symbols``, one matrix for words of equal length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes).tolist():
        (at,) = np.nonzero(sizes == size)
        step = max(1, MOST_HASHES // (2 * symbols * size + 1))
        for k in range(0, len(at), step):
            part = at[k : k + step]
            letters = np.frombuffer("".join([words[i] for i in part]).encode("utf-32-le"), "<u4").reshape(-1, size)
            yield part, (letters.astype(np.uint64) * np.uint64(2654435761) >> np.uint64(12)) % np.uint64(symbols) + np.uint64(1)


def own_hashes(digits: np.ndarray, symbols: int) -> np.ndarray:
    """One hash a row: the digits' polynomial in ``BASE``, modulo 2**64."""
    return (digits * _powers(digits.shape[1])).sum(1, keepdims=True, dtype=np.uint64)


def near_hashes(digits: np.ndarray, symbols: int) -> np.ndarray:
    """The hashes of each row itself and of all that one inserted, deleted or replaced symbol makes of it."""
    n, size = digits.shape
    power = _powers(size + 1)
    terms = digits * power[:size]
    before = np.zeros((n, size + 1), np.uint64)
    np.cumsum(terms, axis=1, dtype=np.uint64, out=before[:, 1:])
    whole = before[:, -1:]
    after = whole - before
    any_symbol = np.arange(1, symbols + 1, dtype=np.uint64) * power[:, None]
    deleted = before[:, :-1] + after[:, 1:] * np.uint64(pow(BASE, -1, 1 << 64))
    replaced = (whole - terms)[:, :, None] + any_symbol[:size]
    inserted = (before + after * np.uint64(BASE))[:, :, None] + any_symbol
    return np.concatenate([deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[BASE] * (n - 1)], np.uint64), dtype=np.uint64)


def _keyed(vocabulary: DataFrame, hashes, symbols: int) -> DataFrame:
    """``word`` and ``key``, one row for each distinct hash that ``hashes`` gives of the reduced word."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, digits in reduced(batch["word"].to_pylist(), symbols):
                keys = np.sort(hashes(digits, symbols), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                words = batch["word"].take(pa.array(np.repeat(at, new.sum(1))))
                yield pa.RecordBatch.from_arrays([words, pa.array(keys[new].view(np.int64))], ["word", "key"])

    return vocabulary.select("word").mapInArrow(keyed, "word string, key bigint")


def near_words(vocabulary: DataFrame, symbols: int = 6) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter: ``word``, ``near`` and its count ``near_n``.

    Each pair comes once from either side. The letters of all words are hashed to a few symbols. Everything within one edit of a
    reduced word is generated and looked up among the reduced words, which a small alphabet keeps few; whoever meets is
    compared letter by letter. More symbols make chance meetings rarer and the neighbourhoods larger; the result is the same.
    """
    index = _keyed(vocabulary, own_hashes, symbols).join(vocabulary, "word").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = _keyed(vocabulary, near_hashes, symbols).join(index, "key").where(F.abs(F.length("word") - F.length("near")) <= 1)
    return met.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def group_variants(vocabulary: DataFrame, ratio: int = 5, symbols: int = 6) -> DataFrame:
    """Trace every word of ``vocabulary`` (``word``, distinct, and ``n``) to the spelling it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is the most frequent of the ``n_near`` words
    one edit away (the first in code-point order among equals), if it is at least ``ratio`` times as frequent; else null. The root is
    where following the forms ends, the word itself if it has none. An empty vocabulary gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary = cut(vocabulary.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = vocabulary.join(near, "word", "left")
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = cut(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Where following ``root`` from each ``word`` ends. Every pass doubles the steps taken, so long chains need few."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps
