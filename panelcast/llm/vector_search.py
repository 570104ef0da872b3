"""Exact top-k inner-product search over an impact-ordered index.

Vectors are integer-valued.  The index holds, for blocks of vectors, postings (dimension, vector,
value) in segments of falling impact: segment after segment the values get smaller in size.  A search adds
up whole segments for a group of queries at once.  After each segment, the part of a vector not
yet read can add at most |query| * |rest of the vector| to its score (Cauchy-Schwarz).  Reading
stops only when that proves, for every query of the group, that no vector outside the possible
members can enter the best k; the possible members are then scored again exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import repeated
from .shared import materialized

BLOCK = 4096
# Lower ends of the impact segments, as shares of the largest value in the block.
LEVELS = (0.45, 0.32, 0.24, 0.18, 0.13, 0.09, 0.05, 0.0)


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): every component x as floor(scale * x).  Vectors that are null, or hold a null
    or non-finite component, are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return (vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
            .where(usable).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(int(sizes.max(initial=0)), 1)), np.int64)
    inside = np.arange(out.shape[1]) < sizes[:, None]
    out[inside] = column.flatten().to_numpy()
    return out


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Index blocks: ids, exact vectors, and per level the postings and what is left after it."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            x = _matrix(pa.concat_arrays([part.column("v")]))
            impact, rest, segments = np.abs(x), x.astype(np.float64), []
            top = impact.max(initial=1)
            for low in LEVELS:
                chosen = (impact >= low * top) & (rest != 0)
                dims, rows = np.nonzero(chosen.T)
                bounds = np.searchsorted(dims, np.arange(x.shape[1] + 1))
                rest[chosen] = 0
                segments.append((bounds, rows.astype(np.int32), x[rows, dims], np.sqrt((rest ** 2).sum(1))))
            block = pickle.dumps((part.column("vec_id").to_numpy(), x, segments), 5)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])


def _exact(queries: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where every partial sum is exact there."""
    d = min(queries.shape[1], x.shape[1])
    q, x = queries[:, :d], x[:, :d]
    if float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * d < 2 ** 53:
        return np.rint(q.astype(np.float64) @ x.T.astype(np.float64)).astype(np.int64)
    return q @ x.T


def search_block(query_ids: np.ndarray, queries: np.ndarray, block: tuple, k: int):
    """(query position, vec_id, score) of each query's best k in one index block."""
    ids, x, segments = block
    dims = min(queries.shape[1], x.shape[1])
    scores = np.zeros((len(ids), len(queries)))  # a vector's scores lie side by side
    weights = np.ascontiguousarray(queries.T, np.float64)
    length = np.sqrt((weights ** 2).sum(0))
    own = ids[:, None] == query_ids[None, :]
    k_here = min(k, len(ids))
    for bounds, rows, values, rest in segments:
        for d in range(dims):
            part = slice(bounds[d], bounds[d + 1])
            if part.start < part.stop:
                scores[rows[part]] += values[part, None] * weights[d]
        slack = rest[:, None] * length * (1 + 1e-9) + 1e-6 * (1 + np.abs(scores))
        sure = np.where(own, -np.inf, scores - slack)
        floor = np.partition(sure, len(ids) - k_here, axis=0)[len(ids) - k_here]
        possible = (scores + slack >= floor) & ~own
        if possible.sum() <= 4 * k * len(queries):  # few enough to score exactly: nothing else can enter
            break
    found = []
    for q in range(len(queries)):
        members = np.flatnonzero(possible[:, q])
        exact = _exact(queries[q:q + 1], x[members])[0]
        best = np.lexsort((ids[members], -exact))[:k]
        found += [(q, int(ids[members[i]]), int(exact[i])) for i in best]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK, query_block: int = 512) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, both (vec_id, v) with
    whole-numbered v: query_id, rank (from 1), vec_id, score.

    A query's own vec_id is no candidate; ties go to the smaller vec_id; fewer candidates give
    fewer rows.  Missing trailing components count as zero.  Every group of queries meets every index block, so the
    work is queries times vectors at worst; each meeting leaves k rows a query."""
    spark = vectors.sparkSession
    index = materialized(vectors.mapInArrow(lambda it: _blocks(it, block), "block binary"))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, query_block):
                part = batch.slice(at, query_block)
                group = pickle.dumps((part.column("vec_id").to_numpy(), _matrix(pa.concat_arrays([part.column("v")]))), 5)
                yield pa.RecordBatch.from_arrays([pa.array([group], pa.binary())], ["queries"])

    # Each query group is sent once to each of the slots that the index blocks are dealt to.
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = repeated(queries.repartition(max(1, slots // 12)).mapInArrow(grouped, "queries binary"), "slot", slots)
    dealt = index.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, data in zip(batch.column("queries"), batch.column("block")):
                query_ids, q = pickle.loads(group.as_py())
                rows = search_block(query_ids, q, pickle.loads(data.as_py()), k)
                columns = list(zip(*rows)) or [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query_ids[i] for i in columns[0]], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64())], ["query_id", "vec_id", "score"])

    found = asked.join(dealt, "slot").select("queries", "block").mapInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
