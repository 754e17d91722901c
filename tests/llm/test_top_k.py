import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tapemill.llm.top_k import quantize, top_k
from tests.llm.corpora import to_row_counts


def vectors(spark, rows):
    ids, values = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "vector": pa.array(values, pa.list_(pa.int64())),
    }
    colliding_columns = {
        name: pa.array([7] * len(rows), pa.int64())
        for name in ("score", "block", "floor", "query_id")
    }
    return spark.createDataFrame(pa.table(columns | colliding_columns))


def compute_reference_top_k(queries, candidates, k):
    results = Counter()
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        results.update(
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scores[:k], start=1)
        )
    return results


@pytest.mark.parametrize("largest", [0, 1, 40, 100_000, 500_000_000])
def test_top_k_matches_brute_force_across_score_ranges(spark, largest):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(5)]) for i in range(-20, 130)
    ]
    rows += [(i, rows[0][1]) for i in range(200, 280)]
    actual = top_k(vectors(spark, rows[::3]), vectors(spark, rows), k=7, block_rows=60)
    assert to_row_counts(actual) == compute_reference_top_k(rows[::3], rows, 7)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [3, -1]), (2, [-5]), (3, []), (4, [1, 1, 9]), (5, [2, 2])]
    edge_case_df = vectors(
        spark,
        [
            *valid_rows,
            (1, [3, -1]),
            (5, [1, 9]),
            (6, None),
            (7, [1, None]),
            (None, [9, 9]),
        ],
    )
    assert to_row_counts(
        top_k(edge_case_df, edge_case_df, k=20)
    ) == compute_reference_top_k(valid_rows, valid_rows, 20)


def test_single_vector_or_empty_input_returns_no_rows(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert [
        top_k(*inputs, k=3).count()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0, 0, 0]


def test_top_k_raises_on_potential_score_overflow(spark):
    overflow_df = vectors(spark, [(1, [1 << 32]), (2, [1 << 32])])
    with pytest.raises(ValueError, match="overflow"):
        top_k(overflow_df, overflow_df, k=1)


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    actual = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64
    ).collect()
    assert dict(actual) == {1: [32, -1], 6: []}
