"""Small corpora for the operator tests; all texts are made up for them."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


@pytest.fixture
def odd_docs(spark):
    """Nulls in every column, empty and long texts, copies, a repeated row, and a column that clashes with results."""
    long = " ".join(f"word{k}" for k in range(30_000))
    rows = [
        (1, "The first line of this text is long enough\nshort\nanother line that is long enough", "en", "a", 1, "x"),
        (2, "The first line of this text is long enough\nshort\nanother line that is long enough", "en", "a", 1, "x"),
        (3, None, None, None, None, None),
        (4, "", "en", "b", 0, "x"),
        (5, " \n\t ", "en", "b", 0, "x"),
        (6, long, "de", "b", 0, "x"),
        (7, "ein Wort", "de", "a", 0, "x"),
        (7, "ein Wort", "de", "a", 0, "x"),
        (None, "no id here, but words", "fr", "c", 0, "x"),
        (8, "😀 é́ ünï – 你好", "zh", "c", 0, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
