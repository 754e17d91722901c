"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a
group. Distinct fingerprints are bucketed by a family of bit masks, built so that for any such pair
at least one mask excludes all the differing bits. The search therefore has no false negatives.

Oversized buckets are not truncated. They are split by a new covering of the bits outside their mask,
which roughly halves those bits each time. Each bucket emits a spanning forest rather than all its pairs.
"""

import random
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapemill.llm.batches import map_text_batches
from tapemill.operators.components import find_component_roots
from tapemill.operators.skew import Salt, prepare_for_aqe_skew_join
from tapemill.sources.scratch import materialize, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET = 8_192

_SEED = 42
_BUCKET_KEYS = ["mask", "key"]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each row, setting bits present in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return [
            np.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ]
            )
        ]

    return map_text_batches(
        docs.select("doc_id", "text"), hash_batch, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row. See :func:`group_fingerprints`."""
    return group_fingerprints(fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Null IDs sort last. Rows with duplicate or null IDs are each grouped by their own text, with the
    text hash as a tiebreaker. Identical rows are deduplicated.
    """
    # Use nullable fields to match the schema read back from a table. A cast in the join would reshuffle the texts.
    fields = f"has_no_id boolean, doc_id {docs.select('doc_id').dtypes[0][1]}, text_hash long"
    row_key = (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(f"struct<{fields}>")
        .alias("doc_id")
    )
    groups = find_near_duplicate_groups(
        docs.select(row_key, "text"), shingle_words, max_distance
    )
    canonical_ids = groups.select(F.col("component_id").alias("doc_id")).distinct()
    # Spark also applies this limit before the shuffle, so each task emits only one row for a heavily duplicated key.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id.text_hash"))
    deduplicated = (
        docs.select(row_key, F.struct("*").alias("row"))
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return deduplicated.join(canonical_ids, "doc_id", "left_semi").select("row.*")


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in the connected component, to each ``doc_id, fingerprint`` row.

    Duplicate rows are preserved. Rows with null IDs are grouped normally, and a group with only null IDs
    has a null ``component_id``. ``max_bucket`` limits the work per bucket without affecting the result.
    """
    df = materialize(df.select("doc_id", "fingerprint"), "fingerprints")
    counts = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    counts = materialize(counts, "distinct-fingerprints")
    buckets = _assign_buckets(counts.select("fingerprint"), max_distance, max_bucket)
    with staged(_find_spanning_edges(buckets, max_distance), "links") as edges:
        roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = counts.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("parent", "fingerprint")
    )
    labels = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labeled = with_roots.join(prepare_for_aqe_skew_join(labels), "root").select(
        "fingerprint", "component_id"
    )
    grouped = Salt.of_loads(counts, ["fingerprint"], "copies").join(
        df, labeled, by=["doc_id"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def build_covering_masks(base_mask: int, max_distance: int) -> list[int]:
    """Build masks that extend ``base_mask`` so that any ``max_distance`` other bits are excluded by some mask.

    Each free bit is labeled with a binary vector of length ``max_distance + 1``. Each nonzero vector
    defines a mask: the bits whose label has an odd dot product with it. Since ``max_distance`` labels
    cannot span the space, some vector has an even dot product with all of them.
    """
    vectors = range(1, 2 << max_distance)
    # Put the unit vectors first so that every mask gains a bit even when few are free.
    labels = sorted(
        random.Random(_SEED).sample(vectors, len(vectors)),
        key=lambda label: label.bit_count() > 1,
    )
    free_bits = [1 << pos for pos in range(64) if not base_mask >> pos & 1]
    labeled_bits = list(zip(free_bits, cycle(labels)))
    extensions = [
        sum(bit for bit, label in labeled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]
    return (np.array(extensions, np.uint64).view(np.int64) | base_mask).tolist()


def _compute_simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _assign_buckets(
    distinct_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return ``mask, fingerprint`` rows so each near-duplicate pair shares a bucket and no bucket is oversized."""
    if not 0 <= max_distance <= 8 or max_bucket < 1 << max_distance:
        raise ValueError(
            "max_distance runs from 0 to 8, and max_bucket must be at least 2 to that power"
        )
    df = distinct_df.withColumn(
        "mask", F.explode(F.lit(np.array(build_covering_masks(0, max_distance))))
    )
    levels = []
    while True:
        df = df.withColumn("key", _bucket_key())
        oversized = materialize(
            df.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > max_bucket),
            "crowded-buckets",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, levels, df).select(
                "mask", "fingerprint"
            )
        levels.append(df.join(oversized, _BUCKET_KEYS, "left_anti"))
        refined_masks = pa.table(
            {
                "mask": masks,
                "finer": [build_covering_masks(mask, max_distance) for mask in masks],
            }
        )
        df = df.join(oversized, _BUCKET_KEYS, "left_semi")
        df = df.join(
            F.broadcast(distinct_df.sparkSession.createDataFrame(refined_masks)), "mask"
        )
        df = df.select("fingerprint", F.explode("finer").alias("mask")).distinct()


def _bucket_key() -> Column:
    return F.col("fingerprint").bitwiseAND(F.col("mask"))


def _find_spanning_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node, parent`` fingerprint pairs that span the connected components within each bucket."""

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_ids in _iter_complete_buckets(batches):
            parents = values[_find_bucket_components(values, bucket_ids, max_distance)]
            yield pa.record_batch({"node": values, "parent": parents}).filter(
                values != parents
            )

    sorted_df = buckets.repartition("mask", _bucket_key()).sortWithinPartitions(
        "mask", _bucket_key(), "fingerprint"
    )
    return sorted_df.mapInArrow(emit_edges, "node long, parent long").distinct()


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted fingerprints and their bucket IDs in chunks aligned to bucket boundaries."""
    masks = values = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"])
        values = np.append(values, batch["fingerprint"])
        keys = masks & values
        bucket_ids = np.cumsum(
            np.append(0, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1]))
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield values[:last_bucket_start], bucket_ids[:last_bucket_start]
        masks = masks[last_bucket_start:]
        values = values[last_bucket_start:]
    yield values, np.zeros(len(values), np.int64)


def _find_bucket_components(
    values: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find within each bucket and return the smallest index in each fingerprint's component."""
    bits = values.view(np.uint64)
    padded_ids = np.append(bucket_ids, -1)
    roots = np.arange(len(values))
    left, offset = roots.copy(), 1
    while len(left := left[padded_ids[left] == padded_ids[left + offset]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            edge_roots = roots[matches], roots[matches + offset]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        offset += 1
    return roots
