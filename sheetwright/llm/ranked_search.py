"""Ranked lexical search: the best documents for each item of a query table, by integer BM25 scores.

The inverted index is partitioned by term. Its owners are visited one after the other, rare terms first. Each item
travels as bundles, one for every shard of documents, that carry the scores collected so far. At each owner a cogroup
brings the bundles of a shard together with the postings of the owner's terms in that shard, and the owner adds what its
terms contribute. A document leaves a bundle when even full marks from all terms still to come can't lift it among the best.
So results are exact, and no group holds more than a shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.llm.common import text_of
from sheetwright.session import stage

#: What each byte of a text counts as: A-Z as a-z, other ASCII letters, digits and all bytes of other characters as they are, the rest as a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are counted at once; bounds the memory that a very long text takes.
CHUNK = 1 << 22
#: Hashes of terms in the filter that keeps terms of no item out of the index. It takes 128 KB however many terms there are.
HASHES = 1 << 20
#: A term's weight times this is more than it can add to a score.
FULL_MARKS = 1_000_000


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    text, start, counts = text.translate(TERM_BYTES), 0, Counter()
    while start < len(text):
        end = text.find(b" ", start + CHUNK)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def term_counts(texts: DataFrame, key: str, wanted: bytes | None = None) -> DataFrame:
    """``key``, ``length`` (all terms with repeats), ``terms`` and ``times`` of every whole text.

    ``wanted`` is a bitmap over hashes of terms; ``terms`` leaves out those whose bit is not set.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8), bitorder="little").tobytes()
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                counts = count_terms(text.as_buffer().to_pybytes())
                lengths.append(counts.total())
                if bits:
                    counts = {term: n for term, n in counts.items() if bits[crc32(term) % HASHES]}
                terms.append([*counts])
                times.append([*counts.values()])
            columns = [batch[key], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "length", "terms", "times"])

    own = texts.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), text_of().alias("text"))
    return own.mapInArrow(counted, f"{key} bigint, length bigint, terms array<string>, times array<bigint>")


def hash_bitmap(terms: DataFrame) -> bytes:
    """A bitmap of :data:`HASHES` bits, set for the hashes of the ``term`` column."""
    at = F.crc32("term") % HASHES + 1
    found = terms.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    parts = {r["part"]: bytes(r["bits"]) for r in found.collect()}
    size = 4096  # bytes of one part, as Spark fixes it
    return b"".join(parts.get(k + 1, bytes(size)) for k in range(HASHES // (8 * size)))


def _exploded(counts: DataFrame, *columns: str) -> DataFrame:
    pair = F.explode(F.arrays_zip("terms", "times")).alias("pair")
    return counts.select(*columns, pair).select(*columns, F.col("pair.terms").alias("term"), F.col("pair.times").alias("times"))


def visit(owner: int, best: int):
    """What owner number ``owner`` does with a shard: add its terms' postings to the bundles, and drop documents that can't get among the ``best``."""

    def added(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        postings = postings.combine_chunks()
        terms = postings["term"].combine_chunks().dictionary_encode()
        codes = terms.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(codes, kind="stable")
        bounds = np.searchsorted(codes[order], np.arange(len(terms.dictionary) + 1))
        spans = {term: order[a:b] for term, a, b in zip(terms.dictionary.to_pylist(), bounds, bounds[1:])}
        carried = [np.array(x, np.int64) for x in bundles["docs"].to_pylist()]
        docs, places = np.unique(np.concatenate([postings["doc_id"].to_numpy(), *carried]), return_inverse=True)
        marks, at = postings["marks"].to_numpy(), places[: len(postings)]
        rows, seen = [], len(postings)
        for ids, scores, item_terms in zip(carried, bundles["scores"].to_pylist(), bundles["terms"].to_pylist()):
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, places[seen : seen + len(ids)], np.array(scores, np.int64))
            seen += len(ids)
            for t in item_terms:
                if t["owner"] == owner and t["term"] in spans:
                    span = spans[t["term"]]
                    np.add.at(total, at[span], marks[span] * t["times"])
            to_come = sum(t["weight"] * t["times"] for t in item_terms if t["owner"] > owner) * FULL_MARKS
            (touched,) = np.nonzero(total)
            if len(touched) > best:
                least = np.partition(total[touched], -best)[-best]
                touched = touched[total[touched] + to_come >= least]
            rows.append((docs[touched], total[touched]))
        kept = [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1)]
        return bundles.select(["shard", "item_id", "terms"]).append_column("docs", kept[0]).append_column("scores", kept[1])

    return added


def search(docs: DataFrame, items: DataFrame, best: int = 10, owners: int = 3, shard: int = 4096) -> DataFrame:
    """The ``best`` documents for each row of ``items`` (``item_id`` and ``text``), searched in all of ``docs`` (``doc_id`` and ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ascending id. Documents without a
    common term are not found, so an item may have fewer rows or none. Terms are runs of ASCII letters, digits and characters
    beyond ASCII. Rows with a null id take no part; null texts have no terms. Rows that share an id add up. ``shard`` is how many documents
    meet in one task, and ``owners`` how many stages the terms are dealt over, by the share of documents that hold them.
    """
    wanted = stage(_exploded(term_counts(items, "item_id"), "item_id").groupBy("item_id", "term").agg(F.sum("times").alias("times")), "item_terms")
    counts = stage(term_counts(docs, "doc_id", hash_bitmap(wanted)).where("length > 0"), "term_counts")
    n, total = counts.agg(F.count("*"), F.sum("length")).first()
    if not n:
        return wanted.where("false").select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))
    common = _exploded(counts).groupBy("term").agg(F.count("*").alias("df")).join(wanted.select("term").distinct(), "term")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    # The last owner has the terms of over an eighth of all documents, the one before it those of over an eighth of that, and so on.
    owner = F.greatest(F.lit(0), owners - 1 - F.floor(F.log(8.0, F.lit(float(n)) / F.col("df")))).cast("int")
    weights = stage(common.select("term", weight.alias("weight"), owner.alias("owner")), "term_weights")

    shards = -(-n // shard)
    terms = F.collect_list(F.struct("term", "times", "weight", "owner")).alias("terms")
    bundles = wanted.join(weights, "term").groupBy("item_id").agg(terms)
    nothing = F.array().cast("array<bigint>")
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard")
    bundles = bundles.select(everywhere, "item_id", "terms", nothing.alias("docs"), nothing.alias("scores"))

    size = F.expr(f"25 + (75 * length * {n}L) div {total}L")
    sized = counts.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "doc_id", size.alias("size"), "terms", "times")
    postings = _exploded(sized, "shard", "doc_id", "size").join(weights, "term")
    postings = postings.select("shard", "doc_id", "term", "owner", F.expr("weight * ((1000000000L * times) div (1000L * times + 8 * size))").alias("marks"))
    for k in range(owners):
        own = postings.where(F.col("owner") == k).drop("owner")
        bundles = bundles.groupBy("shard").cogroup(own.groupBy("shard")).applyInArrow(visit(k, best), bundles.schema)
    found = bundles.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("found"))
    found = found.select("item_id", F.col("found.docs").alias("doc_id"), F.col("found.scores").alias("score"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
