"""Approximate nearest neighbours by cross-polytope hashing.

A table turns every unit vector by three rounds of random sign flips and a
fast Hadamard transform, and finds the signed axis it lies nearest to. A second
turn adds one of a few more axes, the more the larger the table is; both make up
the bucket. Near vectors often share a bucket; a query also probes the buckets
of its next nearest axes, in several tables. All vectors found are ranked by
their exact cosine. Comparisons per query grow with about the 3/4th power of the
table.

Vectors travel in blocks, one for each bucket and Arrow batch, so the join
pairs blocks and numpy compares their members; no row per pair is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir
from forecourt.sources.tables import read_table

_BLOCK = "part int, bucket int, {0}ids binary, {0}vectors binary"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Polytopes:
    """``tables`` independent hash tables of 2 * (padded dimensions) buckets each, cut by 2 * ``axes`` more if there are several."""

    tables: int
    seed: int = 0
    axes: int = 1

    @staticmethod
    def suited(vectors: int, tables: int, seed: int) -> Polytopes:
        """More axes for larger tables."""
        return Polytopes(tables, seed, 1 << max(0, round(np.log2(max(1, vectors)) / 2 - 6)))

    @property
    def probes(self) -> int:
        """Buckets that a query looks into, in each table."""
        return round(16 * self.axes**0.5)

    def turned(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        """The vectors after each turn."""
        size = 1 << max(0, (unit.shape[1] - 1).bit_length())
        padded = np.pad(unit, ((0, 0), (0, size - unit.shape[1])))
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], (self.tables * (1 + (self.axes > 1)), 3, size))
        for flips in signs:
            turned = padded
            for flip in flips:
                turned = turned * flip
                step = 1
                while step < size:
                    pairs = turned.reshape(len(unit), -1, 2, step)
                    turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
                    step *= 2
                turned = turned.reshape(len(unit), size) / np.sqrt(size)
            yield turned

    def buckets(self, unit: np.ndarray, probes: int) -> Iterator[np.ndarray]:
        """For each table, the ``probes`` buckets nearest to each vector, nearest first."""
        turns = self.turned(unit)
        for turned in turns:
            parts = [turned, next(turns)[:, : self.axes]] if self.axes > 1 else [turned]
            axes = [np.concatenate([p, -p], axis=1) for p in parts]
            near = [np.argsort(-a, axis=1, kind="stable")[:, :probes] for a in axes]
            if self.axes == 1:
                yield near[0]
                continue
            # How much farther each axis is than the nearest; pairs of axes go by the sum of squares.
            miss = [(np.take_along_axis(a, n[:, :1], 1) - np.take_along_axis(a, n, 1)) ** 2 for a, n in zip(axes, near)]
            both = (near[0][:, :, None] * axes[1].shape[1] + near[1][:, None]).reshape(len(unit), -1)
            order = np.argsort((miss[0][:, :, None] + miss[1][:, None]).reshape(len(unit), -1), axis=1, kind="stable")[:, :probes]
            yield np.take_along_axis(both, order, 1)


def _valid(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the rows whose vector can be compared, by the vectors' length."""
    found: dict[int, tuple[list, list]] = {}
    for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
        if i is None or not v.is_valid or v.values.null_count or not len(v.values):
            continue
        vector = v.values.to_numpy(zero_copy_only=False)
        if np.isfinite(vector).all() and vector.any():
            ids, vectors = found.setdefault(len(vector), ([], []))
            ids.append(i)
            vectors.append(vector)
    for ids, vectors in found.values():
        yield np.array(ids, dtype=np.int64), np.array(vectors, dtype=np.float64)


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows but for those of equal vectors beyond the ``keep`` smallest different ids, which can't be among a query's nearest."""
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    group = same.ravel()[order]
    new = np.r_[True, (group[1:] != group[:-1]) | (ids[order][1:] != ids[order][:-1])]
    order, group = order[new], group[new]
    first = np.searchsorted(group, group)
    return order[np.arange(len(order)) - first < keep]


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of all pairs of vectors, to the same bit whatever other vectors the blocks hold.

    Components of the unit vectors are cut into two parts of so few bits that no sum of products
    is rounded; only then does the order in which they are added not matter.
    """
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    (a, a_rest), (b, b_rest) = ((high := np.round(x * 2.0**26) / 2.0**26, np.round((x - high) * 2.0**48) / 2.0**48) for x in (a, b))
    return a @ b.T + (a @ b_rest.T + a_rest @ b.T)


def _blocks(hashes: Polytopes, probes: int | None, keep: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut vectors into a block for each table and bucket; ``probes`` None: every bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in (same for batch in batches for same in _valid(batch)):
            if keep:
                kept = _without_spare_copies(ids, vectors, keep)
                ids, vectors = ids[kept], vectors[kept]
            unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            rows: list[tuple[int, int, bytes, bytes]] = []
            few = [list(hashes.buckets(unit[i : i + 512], probes or 2 << 30)) for i in range(0, len(unit), 512)]
            for part, near in enumerate(np.concatenate(b) for b in zip(*few)):
                member = np.repeat(np.arange(len(ids)), near.shape[1])
                order = np.argsort(near.ravel(), kind="stable")
                bucket, member = near.ravel()[order], member[order]
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
                rows += [(part, int(bucket[a]), ids[member[a:b]].tobytes(), vectors[member[a:b]].tobytes()) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "bucket", "ids", "vectors"])

    return run


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest different vectors of each query."""
    query, vector, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((-score, vector, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.r_[True, (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])] if len(query) else np.zeros(0, bool)
    query, vector, score = query[new], vector[new], score[new]
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], vector[keep], score[keep]


def _ranked(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare joined blocks; keep each query's ``k`` nearest in the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            for qi, qv, vi, vv in zip(*(batch.column(c) for c in ("query_ids", "query_vectors", "ids", "vectors"))):
                queries, ids = np.frombuffer(qi.as_buffer(), np.int64), np.frombuffer(vi.as_buffer(), np.int64)
                a = np.frombuffer(qv.as_buffer()).reshape(len(queries), -1)
                b = np.frombuffer(vv.as_buffer()).reshape(len(ids), -1)
                if a.shape[1] != b.shape[1]:
                    continue
                score = _cosines(a, b)
                score[queries[:, None] == ids] = -np.inf
                last = k + len(ids) - len(np.unique(ids))  # an id may come again
                least = -np.partition(-score, last - 1, axis=1)[:, last - 1 : last] if len(ids) > last else -2.0
                q, v = np.nonzero((score >= least) & (score > -np.inf))
                found.append((queries[q], ids[v], score[q, v]))
                held += len(q)
                if held > 1 << 20:
                    found = [_best(found, k)]
                    held = len(found[0][0])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(found, k)], ["query_id", "vec_id", "score"])

    return run


def _search(queries: DataFrame, vectors: DataFrame, k: int, hashes: Polytopes, probes: int | None) -> DataFrame:
    index = vectors.mapInArrow(_blocks(hashes, 1, keep=k + 1), _BLOCK.format(""))
    probed = queries.mapInArrow(_blocks(hashes, probes), _BLOCK.format("")).withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"})
    found = probed.join(index, ["part", "bucket"]).select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(_ranked(k), _FOUND)
    # Several partitions may find the same pair. Dealt by query, rows are shuffled once for both steps.
    pairs = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 8, seed: int = 0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query``
    holds search among all others, by cosine, ties to the smaller ``vec_id``.
    Null, empty and zero vectors and those with null or non-finite components
    take no part; vectors of different length are never near. A query that
    finds fewer than ``k`` in its buckets is compared with every vector.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    queries = vectors.where(is_query).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    hashes = Polytopes.suited(rows.count(), tables, seed)
    found = _search(queries, rows, k, hashes, hashes.probes).checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    rest = _search(short, rows, k, Polytopes(1, seed), None)
    return (
        found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
        .unionByName(rest)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
