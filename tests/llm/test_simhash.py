import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tapemill.llm import queries
from tapemill.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tapemill.session import overridden
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    plan_of,
    generate_random_texts,
    read_parquet_rows,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def compute_reference_groups(ids, fingerprints, max_distance=4):
    """Return ``(id, unsigned fingerprint, group id)`` for each row, using brute-force pairwise Hamming distance."""
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    rows = list(zip(ids, fingerprints))
    return [
        (
            i,
            fp,
            min(
                (j for j, other_fp in rows if other_fp in groups[fp] and j is not None),
                default=None,
            ),
        )
        for i, fp in rows
    ]


def flip_random_bits(value, bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), bits))


def test_masks_cover_every_four_bit_difference():
    masks = np.array(build_covering_masks(0, 4)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], 4)], np.uint64
    )
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_refined_masks_keep_parent_bits_and_cover_remaining_bits():
    parent_mask = build_covering_masks(0, 4)[7]
    refined_masks = build_covering_masks(parent_mask, 4)
    assert all(
        mask & parent_mask == parent_mask and mask != parent_mask
        for mask in refined_masks
    )
    for bits in combinations(
        [1 << n for n in range(64) if not parent_mask >> n & 1], 4
    ):
        assert any(mask & sum(bits) == 0 for mask in refined_masks)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(4, 8_192), (4, 16), (2, 4), (0, 8_192)]
)
def test_groups_match_brute_force_for_any_bucket_size(spark, distance, max_bucket):
    rng = random.Random(5)
    centre, fingerprints = rng.getrandbits(64), [rng.getrandbits(64)]
    for _ in range(60):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([2, 4, 4, 4, 5]), rng)
        )
    fingerprints += [
        flip_random_bits(centre, rng.randint(0, 7), rng) for _ in range(300)
    ]
    ids = rng.sample(range(10_000), len(fingerprints))
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "fingerprint": list(map(signed, fingerprints))})
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = to_row_counts(group_fingerprints(df, distance, max_bucket))
    assert actual == Counter(
        (i, signed(value), group)
        for i, value, group in compute_reference_groups(ids, fingerprints, distance)
    )


def test_edge_case_groups_match_brute_force(spark):
    texts, ids = make_edge_case_rows()
    expected = compute_reference_groups(ids, list(map(plain_fingerprint, texts)))
    actual = to_row_counts(find_near_duplicate_groups(documents(spark, texts, ids)))
    assert actual == Counter((i, signed(value), group) for i, value, group in expected)
    assert {(0, 0, 0), (3, 0, 0)} <= set(actual)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    long_text = " ".join(generate_random_texts(200, vocabulary=5_000))
    texts = [
        long_text,
        long_text + " again",
        long_text.upper(),
        "other words",
        "other words",
        None,
        "",
        "no id",
    ]
    docs = documents(spark, texts, [7, 3, 9, 5, 5, 11, 10, None])
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes and to_row_counts(
        deduped_docs
    ) <= to_row_counts(docs)
    assert to_row_counts(deduped_docs, "doc_id") == {
        (3,): 1,
        (5,): 1,
        (10,): 1,
        (None,): 1,
    }


def test_deduplication_keeps_every_group_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "first"),
        (4, "FIRST"),
        (None, "First"),
        (4, "second"),
        (4, "third"),
        (None, "fourth"),
    ]
    rows += [(None, "fifth"), (None, "FIFTH"), *[(9, "flood")] * 6_000]
    ids, texts = zip(*rows)
    deduped_docs = drop_near_duplicates(documents(spark, texts, ids))
    expected = [
        (1, "first"),
        (4, "second"),
        (4, "third"),
        (None, "fourth"),
        (None, "fifth"),
        (9, "flood"),
    ]
    assert Counter(
        (row.doc_id, row.text.lower()) for row in deduped_docs.collect()
    ) == Counter(expected)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(deduped_docs.select("text"))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert (
        "Exchange" not in plan[plan.index("LeftSemi") : plan.index("WindowGroupLimit")]
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    rows = read_parquet_rows(data_dir)
    expected = compute_reference_groups(
        [row["doc_id"] for row in rows],
        [plain_fingerprint(row["text"]) for row in rows],
    )
    assert to_row_counts(queries.near_copies(spark, data_dir)) == Counter(
        (i, f"{fp:016x}", group) for i, fp, group in expected
    )
