"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from sheetwright.llm import jobs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return Counter(TERM.findall((text or "").translate(SMALL)))


def expected(docs, items, best):
    counts = {i: c for i, text in docs if i is not None and (c := terms_of(text))}
    n, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = {}
        for doc, own in counts.items():
            m = 25 + 75 * own.total() * n // total
            marks = (
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                for t, k in terms_of(text).items() if t in own
            )
            scores[doc] = sum(marks)
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:best]
        rows += [(item, k, d, -s) for k, (s, d) in enumerate(ranked, 1)]
    return sorted(rows)


@pytest.mark.parametrize(("shard", "owners"), [(100, 3), (4096, 1), (7, 5)])
def test_ranks_match_brute_force(spark, data_dir, shard, owners):
    base = os.path.join(data_dir, "sf0.001")
    docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    found = ranked_search.search(docs, items, best=10, owners=owners, shard=shard)
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 10)
    assert sorted(map(tuple, found.collect())) == want


def test_odd_rows(spark, odd_docs, no_docs):
    schema = "item_id bigint, text string, rank string"
    odd = [(1, "Long LINE enough word5 word5", "x"), (2, None, None), (3, "", "x"), (4, "no such-term_here?", "x"), (None, "ein wort", "x"), (5, "你好 ünï", "x")]
    items = spark.createDataFrame(odd, schema)
    distinct = odd_docs.dropDuplicates(["doc_id"])
    rows = [(r["doc_id"], r["text"]) for r in distinct.collect()]
    found = ranked_search.search(distinct, items, best=2, shard=2)
    assert sorted(map(tuple, found.collect())) == expected(rows, [o[:2] for o in odd if o[0]], 2)
    assert ranked_search.search(odd_docs, items).count() > 0
    assert ranked_search.search(no_docs, items).collect() == []
    assert ranked_search.search(odd_docs, items.where("false")).collect() == []


def test_a_long_text_is_counted_in_chunks(monkeypatch):
    monkeypatch.setattr(ranked_search, "CHUNK", 5)
    text = "Abc, abc dé_f " * 50 + "x" * 100
    assert {t.decode(): n for t, n in ranked_search.count_terms(text.encode()).items()} == terms_of(text)


def test_the_job_searches_whole_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    found = jobs.ranked_documents(spark, base)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.groupBy("item_id").count().count() == spark.read.parquet(f"{base}/benchmark.parquet").count()
