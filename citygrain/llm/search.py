"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term whose postings are the vector components in that dimension. Once a query has ``k``
results, terms whose combined upper bound cannot exceed the k-th score are non-essential. Only essential postings are
scanned. The rest are probed in descending order of upper bound while a vector can still reach the top k.

Vectors are partitioned into shards and queries into blocks. A task searches one shard for one block, so its memory
use is bounded regardless of either input's size. Shard results are then merged per query.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from citygrain.runtime import materialize, runs_in_tasks, spread

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096

# Essential terms are recomputed for each segment of a shard. Segments grow because the threshold gradually levels off.
_FIRST_SEGMENT_SIZE = 512
_SEGMENT_GROWTH_FACTOR = 8


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if the result is null, non-finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``vector``, an integer array. A query's own id is excluded from its results,
    and ties go to the smaller id.

    Edge cases: a row is dropped if its id, vector or any component is null, or if its squared norm overflows a long.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Empty input returns no rows. Other columns are ignored.
    """
    queries = materialize(_deduplicate_valid_vectors(queries))
    vectors = materialize(_deduplicate_valid_vectors(vectors))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = max(1, math.ceil(vectors.count() / shard_vectors))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(bucket_col, pmod(F.hash("vec_id"), lit(num_buckets)))
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return spread(df, "block", "shard").groupBy("block", "shard")

    cogrouped = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(bucket_and_replicate(vectors, "shard", num_shards, "block", num_blocks))
    hits = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.where(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


class IndexSegment(NamedTuple):
    """Postings for a range of vectors starting at row ``first``, with upper and lower bounds per term.

    Embeddings are dense, so each term's postings are stored as a row of impacts indexed by vector.
    """

    first: int
    postings: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray


def index_shard(
    vectors: np.ndarray, first_stretch: int = _FIRST_SEGMENT_SIZE
) -> list[IndexSegment]:
    segments, start, size = [], 0, first_stretch
    while start < len(vectors):
        postings = np.ascontiguousarray(vectors[start : start + size].T)
        segments.append(
            IndexSegment(
                start,
                postings,
                postings.max(axis=1, initial=0),
                postings.min(axis=1, initial=0),
            )
        )
        start = start + size
        size = size * _SEGMENT_GROWTH_FACTOR
    return segments


def max_score_search(
    query: np.ndarray, segments: list[IndexSegment], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and scores. Ties go to earlier rows, so later rows must exceed the threshold."""
    best_rows = np.empty(0, np.int64)
    best_scores = np.empty(0, query.dtype)
    for segment in segments:
        threshold = best_scores[-1] if len(best_scores) == k else -np.inf
        rows, scores = _score_above_threshold(threshold, query, segment)
        rows = np.append(best_rows, rows + segment.first)
        scores = np.append(best_scores, scores)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        best_rows = rows[top_indices]
        best_scores = scores[top_indices]
    return best_rows, best_scores


def _score_above_threshold(
    threshold: float, query: np.ndarray, segment: IndexSegment
) -> tuple[np.ndarray, np.ndarray]:
    upper_bounds = np.maximum(query * segment.highest, query * segment.lowest)
    terms = np.flatnonzero(query)
    terms = terms[np.argsort(upper_bounds[terms])]
    cutoffs = threshold - np.cumsum(upper_bounds[terms])
    split = np.count_nonzero(cutoffs >= 0)
    non_essential = terms[:split]
    essential = terms[split:]

    scores = query[essential] @ segment.postings[essential]
    rows = np.arange(len(scores))
    for term, cutoff in zip(non_essential[::-1], cutoffs[:split][::-1]):
        competitive = np.flatnonzero(scores > cutoff)
        rows = rows[competitive]
        scores = scores[competitive]
        if not len(rows):
            break
        scores += query[term] * segment.postings[term][rows]
    return rows[scores > threshold], scores[scores > threshold]


@runs_in_tasks
def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    matrix = _to_matrix(
        pa.chunked_array(
            block["vector"].chunks + shard["vector"].chunks, shard["vector"].type
        )
    )
    segments = index_shard(matrix[len(block) :])
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(block["vec_id"].to_numpy(), matrix):
        rows, scores = max_score_search(query, segments, k + 1)
        hits = np.stack(
            [np.full(len(rows), query_id), ids[rows], scores.astype(np.int64)]
        )
        results.append(hits[:, hits[1] != query_id])
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, using the fastest dtype that represents all scores, bounds and their differences exactly."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_magnitude = 2 * int(np.abs(matrix).max(initial=0)) ** 2 * matrix.shape[1]
    return matrix.astype(
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )
