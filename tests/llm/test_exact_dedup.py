import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapemill.llm.exact_dedup import drop_copies, find_hot_groups, mark_copies
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    plan_of,
    count_shuffled_rows,
)

# Hot-key thresholds that select, respectively, every duplicated text, only the most frequent text, and none.
SHARES = [0.0001, 0.2, 1.0]


def make_skewed_rows():
    texts, ids = make_edge_case_rows()
    hot_key_ids = [*range(100, 130), 129, 129, None]
    return [*texts, *["flood"] * len(hot_key_ids), "Flood", "flood "], [
        *ids,
        *hot_key_ids,
        200,
        201,
    ]


def compute_reference_duplicate_flags(texts, ids):
    expected = Counter()
    for text in {text or "" for text in texts}:
        group = sorted(
            (i for i, other in zip(ids, texts) if (other or "") == text),
            key=lambda i: (i is not None, i),
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (i, group[-1], len(group), index == len(group) - 1, digest)
            for index, i in enumerate(group)
        )
    return expected


@pytest.mark.parametrize("share", SHARES)
def test_duplicate_flags_are_independent_of_hot_key_threshold(spark, share):
    texts, ids = make_skewed_rows()
    assert to_row_counts(
        mark_copies(documents(spark, texts, ids), share)
    ) == compute_reference_duplicate_flags(texts, ids)


@pytest.mark.parametrize("share", SHARES)
def test_dedup_keeps_one_unmodified_row_per_text(spark, share):
    texts, ids = make_skewed_rows()
    docs = documents(spark, texts, ids)
    deduped_df = drop_copies(docs, share)
    assert deduped_df.dtypes == docs.dtypes and to_row_counts(
        deduped_df
    ) <= to_row_counts(docs)
    assert to_row_counts(deduped_df, "doc_id") == Counter(
        (row[0],) for row in compute_reference_duplicate_flags(texts, ids) if row[3]
    )


def test_find_hot_groups_excludes_groups_below_threshold(spark):
    digest = (
        F.when(F.col("id") % 3 == 0, "flood")
        .when(F.col("id") % 50 == 1, "minor")
        .otherwise(F.hex("id"))
    )
    digests = spark.range(3_000, numPartitions=7).select(
        F.col("id").alias("doc_id"), digest.alias("text_sha256")
    )
    assert to_row_counts(find_hot_groups(digests, 0.05)) == {("flood", 2_997, 1_000): 1}


@pytest.mark.parametrize("doc_id", ["7", "NULL"])
@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_identical_hot_key_rows_are_not_shuffled(spark, operator, doc_id):
    docs = spark.range(3_000, numPartitions=4).selectExpr(
        f"if(id < 20, id + 100, {doc_id}) AS doc_id",
        "if(id < 20, hex(id), 'flood') AS text",
    )
    result = operator(docs)
    assert sum(row.asDict().get("kept", True) for row in result.collect()) == 21
    assert 20 <= count_shuffled_rows(result) <= 24


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for plan in map(plan_of, (mark_copies(docs), drop_copies(docs))):
        assert (
            plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
        )
        assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
