"""SentencePiece ids against the library's own, and round trips."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sheetwright.llm import pieces


@pytest.fixture(scope="module", params=["merges", "scores"])
def model_file(request, tmp_path_factory):
    """The public BPE model, and the same pieces as a unigram model."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if request.param == "merges":
        return path
    with open(path, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000.0)
    unigram = tmp_path_factory.mktemp("model") / "unigram.model"
    unigram.write_bytes(model.SerializeToString())
    return str(unigram)


def test_ids_equal_the_librarys(spark, odd_docs, no_docs, model_file):
    more = [(20, "  a   b\n\n  x\t<s> </s> <0x0A>"), (21, "def f(x):\n        return  x  "), (22, "a" * 300), (24, " " * 50_000 + "x"), (25, "  " + "ab" * 20_000), (23, "the them there then thesis")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string"))
    encoded = pieces.encode(docs, model_file)
    library = SentencePieceProcessor(model_file=model_file)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["token_ids"] == library.encode(texts[r["doc_id"]])
        assert r["n_tokens"] == len(r["token_ids"]) and r["restored"]
    assert {r["doc_id"]: r["text"] for r in pieces.decode(encoded, model_file).collect()} == texts
    assert pieces.encode(no_docs, model_file).count() == 0
