"""Nearest neighbours by cosine from randomly rotated one-bit codes, with exact scores for what they can't rule out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows that meet in one task: vectors of one block against queries of one block.
BLOCK = 4096
#: Standard deviations of the estimate that an error bound allows for.
DEVIATIONS = 3.5


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors, packed to bits, and how well each sign vector fits its vector (0 to 1)."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32) @ turn
    return np.packbits(unit >= 0, axis=1), np.abs(unit).sum(1) / np.sqrt(unit.shape[1])


def estimates(bits: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of rotated unit ``queries`` (rows) with coded vectors (columns), and each code's error bound."""
    size = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    found = queries @ signs.T / (np.sqrt(size) * fit)
    return found, DEVIATIONS * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, size - 1))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def index(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """Code every usable vector: ``vec_id``, ``size``, ``embedding``, packed ``bits`` and ``fit``.

    Takes ``vec_id`` and ``embedding``; nothing is fitted to the data, so vectors can be added at any time.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                turn = turns.setdefault(size, rotation(size, seed))
                bits, fit = codes(_matrix(part["embedding"], size), turn)
                columns = [*part.columns, pa.array(map(bytes, bits), pa.binary()), pa.array(fit, pa.float32())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "size", "embedding", "bits", "fit"])

    own = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"), F.size("embedding").alias("size"), F.col("embedding").cast("array<double>")
    )
    return own.mapInArrow(coded, "vec_id bigint, size int, embedding array<double>, bits binary, fit float")


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _nearest(left: pa.Table, right: pa.Table, k: int, seed: int) -> pa.Table:
    """The ``k`` nearest vectors of ``left`` to each query of ``right``, by exact score, then id."""
    found: list[tuple[int, int, float]] = []
    if left.num_rows and right.num_rows:
        size = left["size"][0].as_py()
        ids, vectors, fit = left["vec_id"].to_numpy(), _matrix(left["embedding"], size), left["fit"].to_numpy()
        bits = np.frombuffer(b"".join(left["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
        names, queries = right["vec_id"].to_numpy(), _matrix(right["embedding"], size)
        norms, lengths = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
        guess, bound = estimates(bits, fit, (queries / lengths[:, None]).astype(np.float32) @ rotation(size, seed))
        for name, query, length, near in zip(names, queries, lengths, guess, strict=True):
            near = np.where(ids == name, -np.inf, near)
            exact = lambda rows: (vectors[rows] * query).sum(1) / (norms[rows] * length)
            first = np.argpartition(-near, min(k, len(near)) - 1)[:k]
            worst = exact(first).min() if len(first) == k and np.isfinite(near[first]).all() else -np.inf
            rows = np.flatnonzero((near + bound >= worst) & (ids != name))
            scores = exact(rows)
            best = np.lexsort((ids[rows], -scores))[:k]
            found += zip([int(name)] * len(best), ids[rows][best].tolist(), scores[best].tolist(), strict=True)
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({n: pa.array(c, t) for (n, t), c in zip(types.items(), columns, strict=True)})


def nearest_neighbours(indexed: DataFrame, queries: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors of an :func:`index` to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are rows of an index with the same seed; a vector is never its own neighbour. Vectors and queries are dealt
    to blocks of about ``BLOCK`` rows, and each pair of blocks meets in one task. There the codes estimate all cosines, and only
    vectors whose estimate plus its error bound reaches the ``k``-th exact score found so far are scored exactly.
    Ties go to the smaller id. Vectors meet only others of their size. Repeated rows count as often as they occur.
    """

    def blocks(rows: DataFrame) -> int:
        return max(1, -(-rows.count() // BLOCK))

    ours, theirs = blocks(indexed), blocks(queries)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = indexed.withColumn("a", block(ours)).withColumn("b", every(theirs))
    right = queries.select("vec_id", "size", "embedding").withColumn("b", block(theirs)).withColumn("a", every(ours))
    keys = ("size", "a", "b")
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda x, y: _nearest(x, y, k, seed), "query_id bigint, vec_id bigint, score double"
    )
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
