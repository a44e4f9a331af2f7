"""Approximate nearest neighbours by largest inner product, with a permutation index.

Some vectors serve as pivots. Each vector is represented by the order of its
nearest pivots: all of them, as those further away tell vectors apart too. A
query adds up how far apart each pivot stands in its own order and in a
vector's (Spearman's footrule). The share of vectors with the smallest distances
is then ranked by the true inner product.

Queries and vectors meet in blocks, so no task holds more than one block of
each. Vectors of unequal length get one more dimension that makes them
equally long; then the largest inner product belongs to the nearest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.session import scratch_path

_VECTORS = 20_000  # in a block
_QUERIES = 2_000


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, which makes all of them as long as the longest."""
    rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def index_vectors(vectors: DataFrame, id_col: str, vector_col: str, pivots: int, order: int) -> DataFrame:
    """Store each usable vector with a row number and its nearest pivots, nearest first."""
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(_usable(F.col("vector"))))
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0
    # Copies of one vector are one pivot, so distinct hashes are drawn first.
    drawn = rows.select(F.xxhash64("vector").alias("draw")).distinct().orderBy("draw").limit(pivots)
    drawn = (rows.withColumn("draw", F.xxhash64("vector")).join(F.broadcast(drawn), "draw")
             .groupBy("draw").agg(F.first("vector").alias("vector")).orderBy("draw").toArrow()["vector"])
    chosen = np.zeros((0, 0))
    if len(drawn):
        chosen = _lengthened(_matrix(drawn), longest)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                # As a query, a vector needs no lengthening: its last component is 0.
                near = [_lengthened(vectors, longest) @ chosen.T, vectors @ chosen[:, :-1].T]
                nearest = [np.argsort(-x, axis=1, kind="stable")[:, :order].astype(np.int16) for x in near]
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * nearest[0].shape[1]
                yield pa.record_batch([*batch.columns, *(pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in nearest)],
                                      ["id", "vector", "nearest", "asked"])

    path = scratch_path(vectors.sparkSession, "vectors")
    (rows.mapInArrow(rank, f"id {rows.schema['id'].dataType.simpleString()}, vector array<double>, nearest array<smallint>, asked array<smallint>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def closest(queries: np.ndarray, nearest: np.ndarray, pivots: int, share: float, least: int) -> Iterator[np.ndarray]:
    """For each query, given by its nearest pivots, the positions of the vectors to compare it with."""
    depth = nearest.shape[1]
    # For each pivot, its place in the order of every vector; those left out come after the last place.
    places = np.full((pivots, len(nearest)), depth, np.int16)
    places[nearest.T, np.arange(len(nearest))] = np.arange(depth, dtype=np.int16)[:, None]
    wanted = min(max(int(np.ceil(share * len(nearest))), least), len(nearest))
    for query in queries:
        distance = np.zeros(len(nearest), np.int32)
        for at, pivot in enumerate(query):
            distance += np.abs(places[pivot] - np.int16(at))
        # All vectors as near as the last one wanted, so copies are not told apart.
        yield np.flatnonzero(distance <= np.partition(distance, wanted - 1)[wanted - 1])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    pivots: int = 128, order: int = 128, share: float = 0.4) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), the neighbour's id as ``id_col``, score.

    ``is_query`` is a condition on the column ``id``. All other rows are
    candidates, of which the index picks ``share``. Ties go to the smaller id.
    Vectors that are null or zero, or have null or non-finite components, take
    no part. Rows that repeat an id are vectors of their own. An empty table
    gives an empty result, and with fewer than k others a query gets them all.
    """
    indexed = index_vectors(vectors, id_col, vector_col, pivots, order)
    queries = indexed.where(is_query)
    vector_blocks = max(-(-indexed.count() // _VECTORS), 1)
    query_blocks = max(-(-queries.count() // _QUERIES), 1)

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = queries.drop("nearest").withColumn("query_block", block(query_blocks)).withColumn("vector_block", every(vector_blocks))
    held = indexed.drop("asked").withColumn("vector_block", block(vector_blocks)).withColumn("query_block", every(query_blocks))

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
            rows, ids = vectors["row"].to_numpy(), vectors["id"].to_numpy()
            near = closest(_matrix(queries["asked"]), _matrix(vectors["nearest"]), pivots, share, k + 1)
            for vector, row, candidates in zip(q, queries["row"].to_numpy(), near):
                candidates = candidates[rows[candidates] != row]
                # The matrix product rounds by position, so it only sifts: copies of one vector must get one score.
                rough = v[candidates] @ vector
                if len(rough) > k:
                    least = np.partition(rough, -k)[-k]
                    candidates = candidates[rough >= least - 1e-9 * (np.abs(v[candidates]) @ np.abs(vector))]
                score = (v[candidates] * vector).sum(axis=1)
                best = np.lexsort((ids[candidates], -score))[:k]
                found.append((np.full(len(best), row), ids[candidates][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query", "neighbour", "score"])

    keys = ["query_block", "vector_block"]
    near = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query long, neighbour long, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "neighbour")))
    return (ranked.where(F.col("rank") <= k).join(queries.select(F.col("row").alias("query"), F.col("id").alias("query_id")), "query")
            .select("query_id", "rank", F.col("neighbour").alias(id_col), "score"))
