"""Prepare a corpus for training: clean, deduplicate, mix and tokenize documents.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)`` and returns what
the next one gets as ``docs``; all but the last keep the columns of ``docs``. ``run`` writes
every step's result as Parquet under the shared checkpoint folder and reads it back, so a lost
executor never costs more than the step at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm import jobs, line_dedup, mixing, pieces, simhash, toxicity
from sheetwright.llm.common import read
from sheetwright.session import ensure_checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop toxic documents, as a model learned from the labelled ones tells them; rows with a null id stay."""
    rated = jobs.rated_for_toxicity(spark, docs, base_dir).where(F.col("score") >= toxicity.TOXIC)
    gone = rated.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out of every text the lines that an earlier one has; all documents stay."""
    cleaned = line_dedup.clean_documents(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are close."""
    return simhash.one_of_each_group(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.sampled_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return pieces.encode(docs, jobs.tokenizer_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir`` and return the last one's result."""
    docs = read(spark, base_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
