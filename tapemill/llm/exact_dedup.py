"""Skew-aware exact deduplication that keeps hot keys out of the shuffle. Runs entirely in the JVM.

A Misra-Gries summary finds candidate hot digests, and an exact count verifies them. The id to keep for
each of these few groups is broadcast, so their duplicates are resolved map-side. Only the remaining
rows are shuffled, and no group among them holds more than ``hot_key_fraction`` of all rows.

Texts are compared byte for byte, with null treated as empty. The row with the largest ``doc_id`` is kept.
Null ids rank last, and ties between repeated rows keep exactly one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.sources.scratch import materialize, staged

# The summary has 1 / fraction counters, which bounds the broadcast at 10,000 rows.
HOT_KEY_FRACTION = 0.0001


def mark_copies(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, scanning the texts once."""
    # A materialized row id distinguishes identical rows, so a heavily repeated row is also resolved map-side.
    digests = materialize(
        docs.select(
            "doc_id", _text_digest(), F.monotonically_increasing_id().alias("serial")
        ),
        "digests",
    )
    keep_serial = F.max(F.struct("doc_id", "serial"))["serial"].alias("keep_serial")
    joined = digests.join(
        F.broadcast(find_hot_groups(digests, hot_key_fraction, keep_serial)),
        "text_sha256",
        "left",
    )
    is_hot = F.col("group_size").isNotNull()
    digest_window = Window.partitionBy("text_sha256")
    hot_rows = joined.filter(is_hot).withColumn(
        "kept", F.col("serial") == F.col("keep_serial")
    )
    non_hot_rows = joined.filter(~is_hot).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
            "kept": _duplicate_rank() == 1,
        }
    )
    return non_hot_rows.unionByName(hot_rows).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_copies(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Deduplicate by text, returning one row per distinct text with all its columns."""
    with staged(docs.select("doc_id", _text_digest()), "digests") as digests:
        hot_groups = find_hot_groups(digests, hot_key_fraction)
    rows = docs.select("doc_id", _text_digest(), F.struct("*").alias("row"))
    joined = rows.join(F.broadcast(hot_groups), "text_sha256", "left")
    candidates = joined.filter(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    # Spark also applies this limit before the shuffle, so each task emits only one copy of a repeated top-ranked row.
    return (
        candidates.withColumn("rank", _duplicate_rank())
        .filter("rank = 1")
        .select("row.*")
    )


def find_hot_groups(
    digests: DataFrame, hot_key_fraction: float, *aggregates: Column
) -> DataFrame:
    """Return ``text_sha256, keep_id, group_size`` for duplicate digests exceeding ``hot_key_fraction`` of the rows.

    Any extra ``aggregates`` are computed per digest and appended after these columns.
    """
    # freqItems is Spark's Misra-Gries summary, built per task and then merged. It has no false negatives.
    summary = digests.stat.freqItems(["text_sha256"], hot_key_fraction)
    candidates = summary.select(F.explode(summary.columns[0]).alias("text_sha256"))
    candidate_groups = digests.join(
        F.broadcast(candidates), "text_sha256", "left_semi"
    ).groupBy("text_sha256")
    group_stats = candidate_groups.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), *aggregates
    )
    return materialize(
        group_stats.filter(
            F.col("group_size") > max(1, hot_key_fraction * digests.count())
        ),
        "heavy-digests",
    )


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")


def _duplicate_rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("doc_id"))
    )
