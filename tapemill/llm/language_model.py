"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is split on ASCII whitespace and A-Z are lowercased. Each text is treated as one sentence between
a start and an end token. The model is not pruned: it contains every n-gram in the training data.

Training scans the texts once per order, highest first, and shuffles only hashes and counts. Lower
orders need continuation counts: the number of distinct longer n-grams that extend each n-gram. An n-gram
that occurs ``c`` times contributes ``1 / c`` per occurrence, so these counts are also plain sums. This
avoids skew, because the n-grams of a frequent word or context are never collected in one task.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapemill.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    map_text_batches,
    positions_in_segments,
    split_batches_by_size,
    text_bytes,
    sanitize_text,
)
from tapemill.llm.hash_tables import (
    PARTIAL_SUMS_SCHEMA,
    HashTable,
    MappedTable,
    compute_partial_sums,
    write_table,
)
from tapemill.llm.task_files import create_output_dir, read_bytes, writing
from tapemill.sources.files import Location

ORDER = 3
TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Column indices of the per-n-gram sums: raw count, adjusted count and, except at the highest order, the
# total adjusted count of its continuations and how many of them have an adjusted count of 1, 2 and 3+.
_COUNT = 0
_ADJUSTED = 1
_FOLLOWING = 2
_FOLLOWERS = slice(3, 6)

# Words never contain a space, so they cannot be confused with the start and end tokens.
_START = xxh64_intdigest(b" start")
_END = xxh64_intdigest(b" end")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Appended to each text to terminate its last word and keep 8-byte reads in bounds.
_PADDING = " " * 24


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order. ``rare`` holds the number of n-grams with adjusted counts of 1, 2, 3 and 4."""

    table: HashTable
    distinct: int
    occurrences: int
    adjusted_total: int
    rare: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """Kneser-Ney discounts for adjusted counts of 0, 1, 2 and 3+."""
        if all(self.rare):
            scale = self.rare[0] / (self.rare[0] + 2 * self.rare[1])
            estimates = [
                n - (n + 1) * scale * self.rare[n] / self.rare[n - 1] for n in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class NgramModel:
    """A model stored in a shared directory. ``levels`` is ordered from unigrams upward."""

    folder: str
    levels: list[NgramLevel]

    @property
    def train_tokens(self) -> int:
        return self.levels[0].occurrences


def train_model(
    docs: DataFrame,
    path: str,
    order: int = ORDER,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Train a model on all rows, including duplicates, and write it to a new directory.

    An empty text contributes only an end token. With no rows, the model assigns every token probability 1.
    """
    if order < 1:
        raise ValueError(f"order must be positive, not {order}")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    model_dir = create_output_dir(spark, path)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = (total_bytes // text_bytes_per_shard).bit_length()
    levels: list[NgramLevel] = []
    for n in range(order, 0, -1):
        table = HashTable(
            f"{n}-grams-{xxh64_intdigest(model_dir.encode()):016x}",
            shard_bits,
            6 if levels else 2,
        )
        create_output_dir(spark, f"{path}/{table.name}")
        count_fn = partial(
            _count_ngrams,
            n=n,
            table=table,
            longer=_distribute_tables(spark, model_dir, levels[:1]),
        )
        table, totals = write_table(
            texts.mapInArrow(count_fn, PARTIAL_SUMS_SCHEMA),
            table,
            model_dir,
            _summarize_shard,
        )
        levels.insert(0, NgramLevel(table, *totals[:3], totals[3:]))
    with writing(f"{model_dir}/model.json") as stream:
        stream.write(
            json.dumps([asdict(level) for level in levels], default=sorted).encode()
        )
    return NgramModel(model_dir, levels)


def load_model(spark: SparkSession, path: str) -> NgramModel:
    model_dir = Location(spark, path).uri()
    levels = []
    for level in json.loads(read_bytes(f"{model_dir}/model.json")):
        table = HashTable(**level.pop("table"))
        levels.append(
            NgramLevel(replace(table, shards=frozenset(table.shards)), **level)
        )
    return NgramModel(model_dir, levels)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row, without a shuffle.

    Tokens are the words plus the end token, so an empty text has one. Known tokens occur in the training
    data; all others are treated as one unknown word. ``score`` is the text's log10 probability, and
    ``base_score`` is the same under a smoothed unigram model. Duplicate rows and null IDs are preserved.
    """
    tables = _distribute_tables(docs.sparkSession, model.folder, model.levels)
    scored = map_text_batches(
        docs.select("doc_id", "text"),
        lambda texts: _score_tokens(_tokenize(texts), model.levels, tables.get()),
        "n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _distribute_tables(
    spark: SparkSession, model_dir: str, levels: list[NgramLevel]
) -> WorkerSingleton[list[MappedTable]]:
    """Memory-map the tables on workers, first copying them to each executor unless the directory is mounted."""
    if Location(spark, model_dir).is_mounted():
        return WorkerSingleton(
            spark, lambda: [MappedTable(level.table, model_dir) for level in levels]
        )
    for level in levels:
        spark.sparkContext.addFile(f"{model_dir}/{level.table.name}", recursive=True)
    return WorkerSingleton(
        spark,
        lambda: [
            MappedTable(level.table, SparkFiles.getRootDirectory()) for level in levels
        ],
    )


class _TokenBatch(NamedTuple):
    """Token hashes (including start and end tokens), each token's position in its text, and text offsets."""

    hashes: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    def keys(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Not valid at positions before ``n - 1``."""
        return (
            self.hashes
            if n == 1
            else np.roll(self.keys(n - 1), 1) * _HASH_MULTIPLIER + self.hashes
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding the start token."""
        return np.add.reduceat(np.where(self.places > 0, values, 0), self.bounds[:-1])


def _tokenize(texts: pa.StringArray) -> _TokenBatch:
    data, byte_offsets = text_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _PADDING, "")
    )
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    offsets = lengths_to_offsets(np.diff(np.searchsorted(starts, byte_offsets)) + 2)
    hashes = np.full(offsets[-1], _END, np.uint64)
    is_word = np.ones(offsets[-1], bool)
    hashes[offsets[:-1]] = _START
    is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
    hashes[is_word] = _hash_words(data, starts, ends - starts)
    return _TokenBatch(hashes, positions_in_segments(offsets), offsets)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized 8-byte steps. Only long words, which are rare, are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    for offset in range(0, len(_PADDING), 8):
        idx = np.flatnonzero(lengths > offset) if offset else slice(None)
        mixed = hashes[idx] ^ uint64_view[starts[idx] + offset] & _BYTE_MASKS.take(
            lengths[idx] - offset, mode="clip"
        )
        for _ in range(2):
            mixed ^= mixed >> 32
            mixed *= _HASH_MULTIPLIER
        hashes[idx] = mixed
    for i in np.flatnonzero(lengths > len(_PADDING)):
        hashes[i] = xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes ^ hashes >> 29


def _count_ngrams(
    batches: Iterable[pa.RecordBatch],
    n: int,
    table: HashTable,
    longer: WorkerSingleton[list[MappedTable]],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for order ``n``. ``longer`` holds the completed table for order ``n + 1``, if any."""
    for batch in split_batches_by_size(batches):
        tokens = _tokenize(batch["text"])
        values = np.zeros((len(tokens.hashes), table.width), order="F")
        # The start token alone is only used as context, and no n-gram ends before position n - 1.
        values[:, _COUNT] = values[:, _ADJUSTED] = tokens.places >= max(1, n - 1)
        for higher_order_table in longer.get():
            stats = higher_order_table.look_up(tokens.keys(n + 1))
            has_extension = tokens.places >= n
            weight = has_extension / np.maximum(stats[:, _COUNT], 1)
            np.copyto(values[:, _ADJUSTED], weight, where=has_extension)
            weight = np.roll(weight, -1)
            adjusted = np.roll(stats[:, _ADJUSTED], -1)
            values[:, _FOLLOWING] = weight * adjusted
            values[:, _FOLLOWERS] = (
                weight * (np.minimum(adjusted, 3) == [[1], [2], [3]])
            ).T
        yield compute_partial_sums(table, tokens.keys(n), values)


def _summarize_shard(sums: np.ndarray) -> list[int]:
    """Return one shard's contribution to the :class:`NgramLevel` statistics."""
    counts = sums[:, _COUNT]
    adjusted = sums[:, _ADJUSTED]
    return [
        int(values.sum())
        for values in (
            counts > 0,
            counts,
            adjusted,
            *(adjusted == n for n in (1, 2, 3, 4)),
        )
    ]


def _score_tokens(
    tokens: _TokenBatch, levels: list[NgramLevel], tables: list[MappedTable]
) -> list[np.ndarray]:
    unigrams = levels[0]
    probability = np.full(len(tokens.hashes), 1 / (unigrams.distinct + 1))
    context_totals = np.full(len(probability), unigrams.adjusted_total)
    counts_of_counts = np.array(
        [*unigrams.rare[:2], unigrams.distinct - sum(unigrams.rare[:2])]
    )
    backoff_mass = counts_of_counts @ unigrams.discounts[1:]
    for n, (level, table) in enumerate(zip(levels, tables), start=1):
        stats = table.look_up(tokens.keys(n))
        if n == 1:
            counts = stats[:, _COUNT].copy()
        discounted = (
            stats[:, _ADJUSTED] - level.discounts[np.minimum(stats[:, _ADJUSTED], 3)]
        )
        has_context = (context_totals > 0) & (tokens.places >= n - 1)
        np.divide(
            discounted + backoff_mass * probability,
            context_totals,
            out=probability,
            where=has_context,
        )
        if n < len(levels):
            context_totals = np.roll(stats[:, _FOLLOWING], 1)
            backoff_mass = np.roll(stats[:, _FOLLOWERS] @ levels[n].discounts[1:], 1)
    base = np.log10(counts + BASE_SMOOTHING) - math.log10(
        unigrams.occurrences + BASE_SMOOTHING * (unigrams.distinct + 1)
    )
    return [
        np.diff(tokens.bounds) - 1,
        tokens.sums(counts > 0),
        tokens.sums(base),
        tokens.sums(np.log10(probability)),
    ]
