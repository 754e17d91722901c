"""Exact top-k inner product search using score histograms instead of a full sort.

Queries and candidates are partitioned into blocks, and a task scores a pair of blocks (a tile) by matrix
multiplication. Each pass aggregates a histogram per query and resolves eight more bits of its k-th score.
A final pass emits the candidates that meet that threshold. The score matrix is recomputed rather than
stored or shuffled, and nothing is broadcast, so both inputs can be arbitrarily large.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.sources.scratch import materialize

BLOCK_ROWS = 8_192

_DIGITS_PER_PASS = 8
_BINS = 1 << _DIGITS_PER_PASS
_QUERY_BATCH_SIZE = 128


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``. Self-matches by id are excluded, and ties go to
    the smaller id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    query_blocks = _Blocks.of(queries, block_rows)
    candidate_blocks = _Blocks.of(candidates, block_rows)
    # Scores are bounded by the product of the norms (Cauchy-Schwarz). The margin covers rounding error.
    bound = math.ceil(
        query_blocks.largest_norm * candidate_blocks.largest_norm * (1 + 1e-9)
    )
    if bound >= 1 << 62:
        raise ValueError("scores could overflow 64 bits; quantize with a smaller scale")

    def map_tiles(query_df: DataFrame, reducer: Callable, schema: str) -> DataFrame:
        left = query_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks.count - 1)))
        )
        right = candidate_blocks.rows.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(query_blocks.count - 1)))
        )
        tiles = left.groupBy("block", "other").cogroup(right.groupBy("other", "block"))
        return tiles.applyInArrow(
            lambda query_block, candidate_block: _score_tile(
                query_block, candidate_block, bound, reducer
            ),
            schema,
        )

    # The floor column is a lower bound on each query's k-th score.
    state = query_blocks.rows.withColumn("floor", F.lit(-bound).cast("long"))
    for shift in reversed(range(0, (2 * bound).bit_length(), _DIGITS_PER_PASS)):
        counts = map_tiles(
            state,
            partial(_count_top_bins, k=k, shift=shift),
            "query_id long, item long, value long",
        )
        state = materialize(
            _raise_score_thresholds(state, counts.toDF("vec_id", "edge", "scores"), k),
            "score-floors",
        )
    matches = map_tiles(
        state,
        partial(_filter_by_threshold, k=k),
        "query_id long, item long, value long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.toDF("query_id", "vec_id", "score").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _Blocks:
    """Vectors hash-partitioned by id, with the block index in the ``block`` column."""

    rows: DataFrame
    count: int
    largest_norm: float

    @classmethod
    def of(cls, vectors: DataFrame, block_rows: int) -> "_Blocks":
        df = vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        df = df.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        df = materialize(
            df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        num_rows, max_squared_norm = df.agg(F.count("*"), F.max(squared_norm)).first()
        num_blocks = max(1, math.ceil(num_rows / block_rows))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        return cls(
            df.withColumn("block", block), num_blocks, math.sqrt(max_squared_norm or 0)
        )


def _raise_score_thresholds(state: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Raise each query's ``floor`` to the highest bin edge with at least ``k`` scores at or above it."""
    histogram = counts.groupBy("vec_id", "edge").agg(F.sum("scores").alias("scores"))
    cumulative_count = F.sum("scores").over(
        Window.partitionBy("vec_id").orderBy(F.desc("edge"))
    )
    eligible_bins = histogram.withColumn("reaching", cumulative_count).filter(
        F.col("reaching") >= k
    )
    joined = state.join(
        eligible_bins.groupBy("vec_id").agg(F.max("edge").alias("edge")),
        "vec_id",
        "left",
    )
    return joined.withColumn("floor", F.coalesce("edge", "floor")).drop("edge")


def _score_tile(
    queries: pa.Table, candidates: pa.Table, bound: int, reducer: Callable
) -> pa.Table:
    """Score a tile and apply ``reducer``, which returns parallel arrays of query row indices, items and values."""
    results = [np.empty((3, 0), np.int64)]
    for query_ids, thresholds, candidate_ids, scores in _iter_dot_products(
        queries, candidates.sort_by("vec_id"), bound
    ):
        scores[query_ids[:, None] == candidate_ids] = -bound - 1
        rows, items, values = reducer(scores, thresholds[:, None], candidate_ids)
        results.append(np.stack([query_ids[rows], items, values]))
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "item", "value"]
    )


def _iter_dot_products(
    queries: pa.Table, candidates: pa.Table, bound: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield scores for each batch of queries. Floats are used for speed, but only when they are exact."""
    dtype = (
        np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    )
    left = _to_matrix(queries["vector"], dtype)
    right = _to_matrix(candidates["vector"], dtype)
    dim = min(left.shape[1], right.shape[1])
    ids, thresholds, candidate_ids = (
        c.to_numpy()
        for c in (queries["vec_id"], queries["floor"], candidates["vec_id"])
    )
    for start in range(0, len(ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        yield ids[batch], thresholds[batch], candidate_ids, (
            left[batch, :dim] @ right[:, :dim].T
        ).astype(np.int64)


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _count_top_bins(
    scores: np.ndarray, thresholds: np.ndarray, _ids: np.ndarray, k: int, shift: int
) -> tuple[np.ndarray, ...]:
    """Return lower edges and counts of the bins down to this tile's k-th score. Lower bins cannot affect the top k."""
    flat_bins = (
        np.clip((scores - thresholds) >> shift, -1, _BINS - 1)
        + np.arange(len(scores))[:, None] * (_BINS + 1)
        + 1
    )
    counts = np.bincount(
        flat_bins.ravel(), minlength=len(scores) * (_BINS + 1)
    ).reshape(len(scores), -1)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    return rows, thresholds[rows, 0] + (bins << shift), counts[rows, bins]


def _filter_by_threshold(
    scores: np.ndarray, thresholds: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return ids and scores above the threshold, plus the first ``k`` ties. Later ties cannot make the top k."""
    is_tied = scores == thresholds
    rows, columns = np.nonzero(
        (scores > thresholds)
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k))
    )
    return rows, ids[columns], scores[rows, columns]
