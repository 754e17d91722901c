"""Sums keyed by 64-bit hash, aggregated by Spark and stored as sorted arrays that workers memory-map.

Keys are sharded by hash prefix, so shards stay balanced regardless of key skew. A shard file has one
sorted 64-bit entry per key: the remaining bits of the hash, with the lowest ones replaced by an index
into the shard's dictionary of distinct sums. Counts have low cardinality, so the dictionary is small,
and a key costs little more than eight bytes and one binary search. At any table size, the collision
probability per lookup is about one in a billion or less.

Sums are shuffled as compressed blocks. Each task splits its keys into at most ``2 ** FAN_OUT_BITS`` ranges
to keep blocks large. A table with more shards than that needs an extra shuffle for each such factor.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.llm.task_files import memory_map_file, writing
from tapemill.session import overridden

FAN_OUT_BITS = 8
PARTIAL_SUMS_SCHEMA = "prefix long, size long, keys binary, kind string, sums binary"

# By default Linux allows a process about 65,000 memory mappings, which all open tables have to share.
MAX_MAPPED_SHARDS = 8_192


@dataclass(frozen=True)
class HashTable:
    """Metadata that locates a table's files. Each key has ``width`` sums; ``shards`` holds the non-empty shard ids."""

    name: str
    shard_bits: int
    width: int
    shards: frozenset[int] = frozenset()

    def file(self, base_dir: str, shard: int) -> str:
        return f"{base_dir}/{self.name}/shard-{shard:06d}.bin"


def compute_partial_sums(
    table: HashTable, keys: np.ndarray, values: np.ndarray, common_prefix_bits: int = 0
) -> pa.RecordBatch:
    """Sum the rows of ``values`` by key, returning one ``PARTIAL_SUMS_SCHEMA`` row per hash range.

    ``common_prefix_bits`` is the number of leading bits that all the keys are known to share.
    """
    keys, sums = _sum_by_key(keys, values)
    # Single precision halves the shuffle size, and is exact for counts up to this limit.
    sums = sums.astype(np.float32) if sums.max() <= 1 << 24 else sums
    rows = []
    for prefix, key_slice in _iter_prefix_ranges(
        keys, min(common_prefix_bits + FAN_OUT_BITS, table.shard_bits)
    ):
        # Deltas between sorted hashes have leading zero bytes, which compress well once split into byte planes.
        byte_planes = (
            np.diff(keys[key_slice], prepend=np.uint64(0))
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
        block = {
            "prefix": prefix,
            "size": byte_planes.shape[1],
            "keys": _compress(byte_planes),
        }
        rows.append(
            {**block, "kind": sums.dtype.str, "sums": _compress(sums[key_slice])}
        )
    return pa.RecordBatch.from_pylist(rows)


def write_table(
    partial_sums: DataFrame,
    table: HashTable,
    base_dir: str,
    summarize: Callable[[np.ndarray], list[int]],
) -> tuple[HashTable, list[int]]:
    """Merge the partial sums, which must add up to integers, and write one file per shard.

    Returns the table and the element-wise totals of ``summarize`` applied to each shard's sums.
    """

    def merge_and_split(
        batches: Iterable[pa.RecordBatch], bits: int
    ) -> Iterator[pa.RecordBatch]:
        for _, keys, sums in _concat_blocks(batches, table.width):
            yield compute_partial_sums(table, keys, sums, bits)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, sums in _concat_blocks(batches, table.width):
            keys, sums = _sum_by_key(keys, sums)
            sums = np.rint(sums).astype(np.int64, order="C")
            _write_shard(table.file(base_dir, shard), keys << table.shard_bits, sums)
            yield pa.record_batch({"shard": [shard], "summary": [summarize(sums)]})

    def repartition_by_prefix(blocks: DataFrame, bits: int) -> DataFrame:
        """Give each hash range one partition per shard it covers, so every task reads about one shard of data."""
        shards_per_range = 1 << (table.shard_bits - bits)
        partition_id = (
            F.col("prefix") * shards_per_range
            + F.spark_partition_id() % shards_per_range
        ).cast("int")
        return blocks.withColumn("task", partition_id).repartitionById(
            1 << table.shard_bits, "task"
        )

    for bits in range(FAN_OUT_BITS, table.shard_bits, FAN_OUT_BITS):
        partial_sums = repartition_by_prefix(partial_sums, bits).mapInArrow(
            partial(merge_and_split, bits=bits), PARTIAL_SUMS_SCHEMA
        )
    sharded_sums = repartition_by_prefix(partial_sums, table.shard_bits)
    # Clean up the shuffle files, which are as large as the table and never reused.
    with overridden(
        partial_sums.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        summaries = dict(
            sharded_sums.mapInArrow(
                write_partition, "shard long, summary array<long>"
            ).collect()
        )
    totals = np.sum(
        [summarize(np.empty((0, table.width), np.int64)), *summaries.values()], axis=0
    )
    return replace(table, shards=frozenset(summaries)), totals.tolist()


class MappedTable:
    """A reader for key lookups in a stored table. Shards are memory-mapped lazily.

    The first ``max_mapped`` shards accessed are cached; any others are mapped per lookup. Lookups scan
    the shards sequentially, so evicting the oldest instead would thrash the cache.
    """

    def __init__(
        self, table: HashTable, base_dir: str, max_mapped: int = MAX_MAPPED_SHARDS
    ):
        self._table = table
        self._folder = base_dir
        self._max_mapped = max_mapped
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of sums for each key, with zeros for missing keys."""
        unique_keys, inverse = _unique_with_inverse(keys)
        sums = np.zeros((len(unique_keys), self._table.width), np.int64)
        for shard, key_slice in _iter_prefix_ranges(
            unique_keys, self._table.shard_bits
        ):
            if shard in self._table.shards:
                entries, dictionary = self._shard(shard)
                row_mask = _row_mask(len(dictionary))
                search_keys = (
                    unique_keys[key_slice] << self._table.shard_bits & ~row_mask
                )
                row_indices = (
                    entries.take(np.searchsorted(entries, search_keys), mode="clip")
                    - search_keys
                )
                dictionary.take(
                    row_indices.view(np.int64), axis=0, mode="clip", out=sums[key_slice]
                )
                sums[key_slice][row_indices > row_mask] = 0
        return sums.take(inverse, axis=0)

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard in self._open:
            return self._open[shard]
        content = np.frombuffer(
            memory_map_file(self._table.file(self._folder, shard)), "<u8"
        )
        entries_end = 1 + int(content[0])
        arrays = content[1:entries_end], content[entries_end:].view("<i8").reshape(
            -1, self._table.width
        )
        if len(self._open) < self._max_mapped:
            self._open[shard] = arrays
        return arrays


def _iter_prefix_ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Yield each distinct prefix of length ``bits`` in the sorted keys, with the slice of keys that share it."""
    prefixes = (keys >> 32 >> (32 - bits)).astype(np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(prefixes, prepend=-1)), len(keys)]
    ):
        yield int(prefixes[start]), slice(start, end)


def _concat_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the prefix and the concatenated keys and sums of a partition's blocks, or nothing if it is empty."""
    if blocks := [row for batch in batches for row in batch.to_pylist()]:
        yield blocks[0]["prefix"], *map(
            np.concatenate, zip(*(_decompress_block(block, width) for block in blocks))
        )


def _write_shard(path: str, keys: np.ndarray, sums: np.ndarray) -> None:
    """Write the entry count, the sorted entries and the dictionary of distinct rows of sums."""
    row_type = pa.binary(sums.shape[1] * sums.itemsize)
    encoded = pa.Array.from_buffers(
        row_type, len(sums), [None, pa.py_buffer(sums)]
    ).dictionary_encode()
    entries = keys & ~_row_mask(
        len(encoded.dictionary)
    ) | encoded.indices.to_numpy().astype(np.uint64)
    with writing(path) as stream:
        stream.write(np.append(np.uint64(len(entries)), np.sort(entries)))
        stream.write(b"".join(encoded.dictionary.to_pylist()))


def _row_mask(num_rows: int) -> np.uint64:
    return np.uint64((1 << (num_rows - 1).bit_length()) - 1)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = _unique_with_inverse(keys)
    return (
        unique_keys,
        np.array([np.bincount(inverse, column) for column in values.T]).T,
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them.

    Sorting with each key's index packed into its low bits is far faster than argsort, and leaves the fallback nearly sorted input.
    """
    index_mask = _row_mask(len(keys) + 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys.take(order)
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _compress(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), "zstd", asbytes=True)


def _decompress_block(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    num_keys = block["size"]
    dtype = np.dtype(block["kind"])
    byte_planes = np.frombuffer(
        pa.decompress(block["keys"], num_keys * 8, "zstd"), np.uint8
    ).reshape(8, num_keys)
    sums = np.frombuffer(
        pa.decompress(block["sums"], num_keys * width * dtype.itemsize, "zstd"), dtype
    )
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), np.uint64)), sums.reshape(
        num_keys, width
    )
