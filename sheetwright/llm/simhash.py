"""Near-duplicate documents by SimHash fingerprints, found through shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import cut, text_of
from sheetwright.llm.components import connected_components

SEED = 42
#: Shingles whose bits are counted at once; bounds the memory that a very long text takes.
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number.

    A-Z count as a-z. Words are runs without ASCII white space, and each run
    of ``shingle`` words is hashed, repeats included; a shorter text is one
    shingle. A bit is set if it is set in over half of the hashes. A text
    without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    last = ends[width - 1 :].tolist()
    first = [0, *(ends[: len(words) - width] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(last), CHUNK):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(joined[a:b], SEED)
                for a, b in zip(first[k : k + CHUNK], last[k : k + CHUNK], strict=True)
            ),
            "<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash of the whole text; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t.as_buffer().to_pybytes(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())], ["doc_id", "bits"])

    own = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    return own.mapInArrow(hashed, "doc_id bigint, bits bigint")


def block_keys(bits: Column, distance: int, blocks: int) -> Column:
    """Keys of which fingerprints within ``distance`` bits of each other share at least one.

    The 64 bits are cut into ``blocks`` blocks. At most ``distance`` of them
    can differ, so some ``blocks - distance`` of them agree; there is one key
    for each choice of that many blocks.
    """
    edge = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = sum((1 << edge[i + 1]) - (1 << edge[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*(F.struct(F.lit(k).alias("k"), bits.bitwiseAND(F.lit(m)).alias("v")) for k, m in enumerate(masks)))


def close_pairs(nodes: DataFrame, distance: int, blocks: int) -> DataFrame:
    """All pairs ``a < b`` of the distinct ``bits`` of ``nodes`` that differ in at most ``distance`` bits; some come twice."""
    keys = nodes.select("bits", F.explode(block_keys(F.col("bits"), distance, blocks)).alias("key"))
    keys = keys.select("bits", F.col("key.k").alias("k"), F.col("key.v").alias("v"))
    # Spark takes the keys for as small as the fingerprints they come from, and would broadcast them.
    left, right = keys.withColumnRenamed("bits", "a"), keys.withColumnRenamed("bits", "b").hint("merge")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, ["k", "v"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Give every document its SimHash and the smallest id reachable through close fingerprints.

    Returns ``doc_id``, ``bits`` and ``component_id``, one row per input row.
    Equal fingerprints are one node, so copies cost no pairs. Different ones are
    compared only if they share a key of :func:`block_keys`, and the join
    itself checks the exact bit distance, so no unverified pair leaves it.
    ``blocks`` must exceed ``distance``; more blocks make keys longer and
    chance meetings rarer, at the price of more keys.

    Rows with a null id are fingerprinted and keep a null ``component_id`` unless
    a document with an id is reachable. Repeated ids give repeated rows. Empty
    texts have fingerprint 0 and are linked like any others. Other columns are
    ignored.
    """
    if not 0 <= distance < blocks <= 64:
        raise ValueError("blocks must exceed distance")
    marked = cut(fingerprints(docs, shingle))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    linked = connected_components(close_pairs(nodes, distance, blocks))
    grouped = nodes.join(linked, nodes["bits"] == linked["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, whole rows unchanged.

    Rows with a null id are kept, as nothing names them. Rows that share the
    smallest id are all kept.
    """
    found = near_duplicates(docs, shingle, distance)
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
