import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapemill.llm import queries
from tapemill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
    rank_within_lengths,
)
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


def compute_reference_fill_levels(lengths, capacity):
    """Return sorted token counts per sequence after packing pieces one at a time with best-fit decreasing."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (level for level in fill_levels if level + length <= capacity), default=None
        )
        if best_fit is None:
            fill_levels.append(length)
        else:
            fill_levels[fill_levels.index(best_fit)] += length
    return sorted(fill_levels)


def compute_fill_levels(placements):
    """Return sorted token counts per sequence from ``sequence_id, offset, length`` rows, asserting no gaps or overlaps."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def build_reference_pieces(tokenizer_file, texts, ids, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in zip(ids, texts):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(sorted(range(len(tokens), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, tokens[start:end].tobytes()


def assert_best_fit(packed, capacity):
    placements = packed.select("sequence_id", "offset", "length").collect()
    assert compute_fill_levels(placements) == compute_reference_fill_levels(
        [row.length for row in placements], capacity
    )


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    plan = plan_slots(histogram, 20)
    lengths = list(Counter(histogram).elements())
    placements = {
        (run.length, run.first_rank + n): (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan
        for n in range(run.count)
    }
    assert set(placements) == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert compute_fill_levels(placements.values()) == compute_reference_fill_levels(
        lengths, 20
    )


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 1_025)}
    plan = plan_slots(histogram, 1_024)
    assert len(plan) < 10_000 and sum(run.count for run in plan) == sum(
        histogram.values()
    )


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(
    spark, tokenizer_file
):
    texts, ids = make_edge_case_rows()
    packed = pack_pieces(
        chunk_documents(documents(spark, texts, ids), tokenizer_file, 2, 64), 64
    )
    expected = Counter(build_reference_pieces(tokenizer_file, texts, ids, 64))
    assert (
        to_row_counts(packed, "doc_id", "piece", "start", "length", "ids") == expected
    )
    assert_best_fit(packed, 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.parametrize("lanes", [1, 7])
def test_packing_handles_skewed_lengths_and_column_name_collisions(spark, lanes):
    colliding_columns = [
        f"'junk' AS `{name}`"
        for name in ("rank", "lane", "order", "count", "row", "offset")
    ]
    length_expr = "if(id % 3 = 0, 3, id % 10 + 1) AS length"
    packed = pack_pieces(
        spark.range(900).selectExpr(
            "id DIV 2 AS doc_id", "0 AS piece", length_expr, *colliding_columns
        ),
        10,
        lanes,
    )
    assert to_row_counts(packed, "rank", "lane", "order", "count", "row") == {
        ("junk",) * 5: 900
    }
    assert_best_fit(packed, 10)


def test_ranking_spreads_skewed_id_across_lanes(spark):
    df = spark.range(30_000).selectExpr(
        "5L AS length", "if(id % 3 = 0, 7, xxhash64(id)) AS order", "id AS serial"
    )
    ranked = (
        rank_within_lengths(df, {5: 30_000}, lanes=100).select("lane", "rank").collect()
    )
    assert sorted(row.rank for row in ranked) == list(range(30_000))
    assert max(Counter(row.lane for row in ranked).values()) < 2_000


def test_pieces_with_null_ids_are_packed_without_gaps(spark):
    pieces = spark.range(3_000).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "0 AS piece", "5 AS length", "id AS mark"
    )
    packed = pack_pieces(pieces, 10).collect()
    assert sorted(row.mark for row in packed) == list(range(3_000))
    assert (
        compute_fill_levels((row.sequence_id, row.offset, row.length) for row in packed)
        == [10] * 1_500
    )


@pytest.mark.parametrize("length", ["0", "11", "CAST(NULL AS INT)"])
def test_packing_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, {length} AS length"), 10
        )


def test_corpus_is_packed_losslessly(spark, data_dir, tokenizer_file):
    rows = read_parquet_rows(data_dir)
    packed = queries.packed_pieces(spark, data_dir)
    pieces = build_reference_pieces(
        tokenizer_file,
        [row["text"] for row in rows],
        [row["doc_id"] for row in rows],
        1_024,
    )
    expected = Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        to_row_counts(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert_best_fit(packed, 1_024)
