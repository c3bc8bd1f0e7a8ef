"""The corpus operators applied to the tables of an input folder.

Each job takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` whole and
returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm import byte_pairs, language_model, line_dedup, mixing, multiset_hash, one_bit_search, pieces, quality, ranked_search, secrets, simhash, toxicity
from sheetwright.llm.common import cut, fold, read, text_of


def _labels(spark: SparkSession, base_dir: str, label: str, taught: Column) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of all labelled documents that ``taught`` allows."""
    return read(spark, base_dir, "labels").where(taught & F.col(label).isin(0, 1)).select("doc_id", label)


def rated_for_toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Toxicity of ``docs`` by a model learned from the labelled documents of ``base_dir``; fold 1 of 3 is held out."""
    taught = fold(F.col("doc_id"), 3) != 1
    # Texts meet their labels by a shuffle that sorts none of them; a table of all labels may be too large to broadcast.
    labels = _labels(spark, base_dir, "toxic", taught).hint("shuffle_hash")
    texts = read(spark, base_dir, "documents").where(taught).select("doc_id", "text")
    model = toxicity.train(texts.join(labels, "doc_id"))
    found = cut(toxicity.find_passages(docs, model))
    return toxicity.rate(found, toxicity.fit_scale(found, read(spark, base_dir, "labels").where(taught)))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages."""
    return rated_for_toxicity(spark, read(spark, base_dir, "documents"), base_dir).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
        "passages",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality with a model learned from preferences; fold 2 of 4 is held out."""
    rows = cut(quality.measured(read(spark, base_dir, "documents"), "doc_id"))
    model = quality.fit(rows.join(_labels(spark, base_dir, "quality", fold(F.col("doc_id"), 4) != 2), "doc_id"))
    return quality.score_measured(rows, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest id in its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is drawn when sources, languages and topics are mixed evenly, and whether it is."""
    return mixing.mix(read(spark, base_dir, "documents"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, or nearly has."""
    return line_dedup.dedup_lines(read(spark, base_dir, "documents"))


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of every document, and whether decoding them restores its text."""
    return pieces.encode(read(spark, base_dir, "documents"), tokenizer_model())


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with that copy and with the next document.

    The last quarter of the copy is replaced by the beginning of the next document.
    """
    docs = multiset_hash.marked(read(spark, base_dir, "documents").select("doc_id", text_of().alias("text")))
    pairs = multiset_hash.with_next(docs.select("doc_id", F.struct("text", "mark").alias("own")), "own")
    text, following = F.col("own.text"), F.col("next.text")
    size, new = F.length(text), F.floor(F.length(text) / 4).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - new), F.substring(following, F.lit(1), new))
    pairs = pairs.select(
        "doc_id",
        size.cast("bigint").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        F.col("own.mark").alias("text_mark"),
        F.col("next.mark").alias("next_mark"),
        edited.alias("text"),
    )
    pairs = multiset_hash.marked(pairs).withColumnRenamed("mark", "edited_mark")
    shown = lambda name: F.array_join(F.transform(name, lambda x: F.lower(F.lpad(F.hex(x), 15, "0"))), "")
    return pairs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        shown("text_mark").alias("fingerprint"),
        shown("edited_mark").alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("text_mark"), F.col("edited_mark")).alias("near_edited"),
        multiset_hash.likeness(F.col("text_mark"), F.col("next_mark")).alias("near_next"),
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every embedding whose id is divisible by 50, among all the others."""
    indexed = cut(one_bit_search.index(read(spark, base_dir, "embeddings")))
    return one_bit_search.nearest_neighbours(indexed, indexed.where("vec_id % 50 = 0"), k=5)


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model; fold 2 of 7 is held out from learning."""
    docs = read(spark, base_dir, "documents")
    training = docs.where(fold(F.col("doc_id"), 7) != 2)
    counts = cut(language_model.count_tokens(training))
    corpus = language_model.corpus_of(counts)
    model = language_model.train(training, counts, corpus)
    return language_model.score_texts(docs, counts, corpus, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def leaked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string that could be a credential, with the probability that it is one.

    The dictionary is the corpus's own frequent words. The forest learns from the
    findings of which the format settles what they are, and judges all of them.
    """
    docs = read(spark, base_dir, "documents")
    frequent = language_model.corpus_of(language_model.count_tokens(docs).where("n > 1"), 20_000).frequent
    words = (w.decode().strip(".,;:!?") for w in frequent)
    found = cut(secrets.find_candidates(docs, frozenset(w for w in words if len(w) > 3 and w.isalpha())))
    return secrets.judge(found, secrets.train(found))


def byte_encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many byte-level BPE tokens every document has, with digests of their ids and of the text they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(read(spark, base_dir, "documents"), rank_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    decoded = byte_pairs.decode(encoded.withColumn("ids_sha256", F.sha2(ids, 256)), rank_file)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, ranked among all documents."""
    return ranked_search.search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"), best=10)
