"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from sheetwright.llm import spelling

LETTERS = "abcdeéñ"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("symbols", [2, 6])
def test_variants_match_brute_force(spark, symbols):
    rng = random.Random(symbols)
    counts = {"".join(rng.choices(LETTERS, k=rng.randint(1, 6))): 5 ** rng.randint(0, 8) for _ in range(1500)}
    counts |= {"x" * 3000: 5, "x" * 3001: 100, "x" * 2999: 1}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(vocabulary, symbols=symbols).collect()}
    assert found == expected(counts, 5)
    assert any(form and root != form for form, root, *_ in found.values())


def test_neighbourhoods_hold_every_edit():
    digits = np.array([[1, 2, 2], [3, 1, 1]], np.uint64)
    near = spelling.near_hashes(digits, 3)
    for row, hashes in zip(digits.tolist(), near.tolist()):
        made = [row[:k] + row[k + 1 :] for k in range(3)]
        made += [row[:k] + [s] + row[k + 1 :] for k in range(3) for s in (1, 2, 3)]
        made += [row[:k] + [s] + row[k:] for k in range(4) for s in (1, 2, 3)]
        assert set(hashes) == {spelling.own_hashes(np.array([m], np.uint64), 3).item() for m in made}


def test_words_are_runs_of_letters(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Àb-CDÉ x2y\nstraße"), (2, None), (3, ""), (None, "ab")], "doc_id bigint, text string")
    words = [tuple(r) for r in spelling.words_of(docs).collect()]
    assert words == [(1, "Àb"), (1, "cdÉ"), (1, "x"), (1, "y"), (1, "straße"), (None, "ab")]
    counts = spelling.count_words(spelling.words_of(odd_docs), least_length=4, least_count=2)
    assert {r["word"]: r["n"] for r in counts.collect()} == {
        "word": 30_000, "wort": 2, "first": 2, "line": 4, "this": 2, "text": 2, "long": 4, "enough": 4, "short": 2, "another": 2, "that": 2,
    }
    empty = spelling.group_variants(spelling.count_words(spelling.words_of(no_docs)))
    assert empty.collect() == []


def test_variants_of_a_corpus_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    counts = {r["word"]: r["n"] for r in spelling.count_words(spelling.words_of(docs)).collect()}
    vocabulary = spelling.count_words(spelling.words_of(docs))
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(vocabulary).collect()}
    assert found == expected(counts, 5)
