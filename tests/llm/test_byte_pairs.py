"""Byte-level BPE ids against the library's own, and round trips."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetwright.llm import byte_pairs, jobs


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def rank_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def words_and_library(rank_file):
    with open(rank_file, "rb") as f:
        words = byte_pairs.Words(byte_pairs.Transducer(f.read()))
    ranks = words.transducer.ranks
    return words, tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys(spark, odd_docs, no_docs, rank_file):
    more = [(20, "  a   b\n\n  x\t<|endoftext|> it's we'LL"), (21, "a" * 300_000), (22, "\x1c!\x85  　x"), (23, "́e")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    _, library = words_and_library(rank_file)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoded = byte_pairs.encode(docs, rank_file)
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["token_ids"] == library.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(r["token_ids"])
    decoded = byte_pairs.decode(encoded, rank_file)
    assert decoded.columns == ["doc_id", "n_tokens", "text"]
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == texts
    assert byte_pairs.decode(byte_pairs.encode(no_docs, rank_file), rank_file).count() == 0


def test_any_text_has_the_librarys_ids(rank_file):
    words, library = words_and_library(rank_file)

    @settings(max_examples=500, deadline=None)
    @given(st.text() | st.text("abc 'st\n") | st.text("aeo ", min_size=50))
    def check(text):
        ids = [i for word in byte_pairs.SPLIT.findall(text) for i in words.transducer.tokenize(word.encode())]
        assert ids == library.encode_ordinary(text)
        assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)

    check()


def test_states_may_be_forgotten_at_any_time(rank_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_STATES", 3)
    monkeypatch.setattr(byte_pairs, "MOST_WORDS", 2)
    words, library = words_and_library(rank_file)
    text = "Tokens come out as soon as they are settled, unforgettably so. " * 3
    assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))


def test_short_words_leave_no_states_behind(rank_file):
    """However many new words there are, none takes memory in the transducer."""
    words, library = words_and_library(rank_file)
    texts = [" ".join(f"{k * 7919:x}ungen{j}" for j in range(20)) for k in range(100)]
    for text, ids in zip(texts, words.encode_all(texts), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
    assert len(words.transducer.states) == 1


def test_characters_wait_for_all_their_bytes(rank_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "STEP", 1)
    words, library = words_and_library(rank_file)
    text = "a😀你́"
    ids = pa.array(library.encode_ordinary(text), pa.int32())
    tokens = pa.array([words.transducer.tokens[k] for k in range(len(words.transducer.tokens))], pa.large_binary())
    bits = list(byte_pairs.decoded_bits(ids, tokens))
    assert "".join(bits) == text and "�" not in bits and len(bits) > 4
    assert "".join(byte_pairs.decoded_bits(ids[:2], tokens)) == "a�"


def test_document_digests_match_the_library(spark, data_dir):
    """The job over a whole table, worked out again with the library."""
    from hashlib import sha256

    base = os.path.join(data_dir, "sf0.001")
    library = words_and_library(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))[1]
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = jobs.byte_encoded_documents(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == sha256(texts[r["doc_id"]].encode()).hexdigest()
