"""Best-fit-decreasing packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The plan
therefore needs only the length histogram, and its size depends only on the capacity (Krell et al.,
2021). Each piece is then matched to a slot by its rank among pieces of the same length.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tapemill.llm.batches import (
    lengths_to_offsets,
    positions_in_segments,
    split_batches_by_size,
    sanitize_text,
)
from tapemill.llm.token_ids import ids_to_binary_array, create_shared_encoder
from tapemill.sources.scratch import materialize

# Approximate number of equal-sized buckets used for ranking, regardless of skew in piece lengths.
RANK_BUCKETS = 16_384

# Split a bucket that exceeds twice its expected size by this many rows, which random variation would not cause.
BUCKET_SLACK = 1_000


class SlotRange(NamedTuple):
    """Slots for ``count`` equal-length pieces across consecutive sequences, with ``per_sequence`` in each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split it into ``doc_id, piece, start, length, ids`` rows.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than it.
    An empty text yields a one-token piece. Duplicate rows and null IDs get no special handling.
    """
    encoder = create_shared_encoder(docs.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids, doc_offsets = encoder.get().encode(batch["text"])
            counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = positions_in_segments(lengths_to_offsets(counts))
            piece_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1] - (counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(piece_offsets),
                    "ids": ids_to_binary_array(ids, piece_offsets),
                }
            )

    df = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, lanes: int = RANK_BUCKETS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each ``doc_id, piece, length`` row, preserving other columns.

    Sequences are numbered from 0 and filled without gaps. Existing columns with these two names are
    replaced. Each duplicate row gets its own slot. Raises ``ValueError`` for lengths outside 1 to ``capacity``.
    """
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .cast("long")
        .alias("length")
    )
    # The serial number breaks ties between pieces with the same ID. Materializing keeps it stable across task retries.
    keys = (
        length,
        F.xxhash64("doc_id", "piece").alias("order"),
        F.monotonically_increasing_id().alias("serial"),
    )
    df = materialize(
        pieces.drop("sequence_id", "offset").select(*keys, F.struct("*").alias("row")),
        "pieces",
    )
    histogram = dict(df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = _create_lookup_table(
        pieces.sparkSession, SlotRange._fields, plan_slots(histogram, capacity)
    )
    slot_idx = F.col("rank") - F.col("first_rank")
    ranked = rank_within_lengths(df, histogram, lanes)
    assigned = ranked.join(plan, "length").filter(
        (slot_idx >= 0) & (slot_idx < F.col("count"))
    )
    return assigned.withColumn("place", slot_idx).selectExpr(
        "row.*",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in offset order, returning ``sequence_id, doc_ids, offsets, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit-decreasing plan from a length histogram, one range of sequences at a time.

    Each length adds at most two ranges and visits each range once, so the plan has fewer than
    ``capacity * (capacity + 2)`` entries for any number of pieces, and usually about ``2 * capacity``.
    """
    ranges_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    ranges_by_free_space[capacity].append(range(sum(histogram.values())))
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        rank, free_space = 0, length
        while rank < total:
            while not ranges_by_free_space[free_space]:
                free_space += 1
            seq_range = ranges_by_free_space[free_space].pop()
            # The best-fit sequence remains the best fit as long as another piece of this length fits.
            per_seq = min(free_space // length, total - rank)
            filled = seq_range[: (total - rank) // per_seq]
            plan.append(
                SlotRange(
                    length,
                    rank,
                    per_seq * len(filled),
                    filled.start,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += per_seq * len(filled)
            ranges_by_free_space[free_space - per_seq * length].append(filled)
            if remaining := seq_range[len(filled) :]:
                ranges_by_free_space[free_space].append(remaining)
    return plan


def rank_within_lengths(
    df: DataFrame, histogram: Mapping[int, int], lanes: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length to a DataFrame of ``length, order, serial``.

    Rows are sorted only within their bucket (``lane``), then offset by the row count of preceding buckets.
    """
    df, sizes = _assign_rank_buckets(df, histogram, lanes)
    running_counts = dict.fromkeys(histogram, 0)
    bucket_offsets = []
    for length, bucket, count in sorted(sizes):
        bucket_offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("order", "serial")
    )
    offsets_df = _create_lookup_table(
        df.sparkSession, ("length", "lane", "before"), bucket_offsets
    )
    df = df.withColumn("in_lane", rank_in_bucket).join(offsets_df, ["length", "lane"])
    return df.withColumn("rank", F.col("before") + F.col("in_lane") - 1)


def _assign_rank_buckets(
    df: DataFrame, histogram: Mapping[int, int], lanes: int
) -> tuple[DataFrame, list[Row]]:
    """Add a bucket column (``lane``) and return bucket sizes. Each length gets buckets in proportion to its rows.

    Duplicate pieces hash to the same bucket, so oversized buckets are salted, adding at most ``lanes / 2`` buckets.
    """
    total = max(1, sum(histogram.values()))
    n_buckets = [
        math.ceil(lanes * histogram.get(length, 1) / total)
        for length in range(max(histogram, default=0) + 1)
    ]
    df = df.withColumn(
        "lane",
        F.pmod("order", F.expr(f"array({', '.join(map(str, n_buckets))})[length]")),
    )
    sizes, max_size = (
        df.groupBy("length", "lane").count().collect(),
        2 * total / lanes + BUCKET_SLACK,
    )
    if skewed := [
        (length, bucket, math.ceil(count / max_size))
        for length, bucket, count in sizes
        if count > max_size
    ]:
        split_counts = _create_lookup_table(
            df.sparkSession, ("length", "lane", "parts"), skewed
        )
        salt = F.pmod(F.xxhash64("serial"), F.coalesce("parts", F.lit(1)))
        df = df.join(split_counts, ["length", "lane"], "left").withColumn(
            "lane", F.col("lane") + lanes * salt
        )
        sizes = df.groupBy("length", "lane").count().collect()
    return df, sizes


def _create_lookup_table(
    spark: SparkSession, names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    """Create a broadcast lookup table of integers. Its size is bounded by the capacity and bucket count."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(list(columns), names=list(names)))
    )
