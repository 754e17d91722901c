import pytest
from pyspark.sql import functions as F
from tapemill.operators import trade_audits
from tapemill.operators.skew import Salt
from tests.builders import NOON_MS, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, where a third share one hot key and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 100 > 1, (F.col("id") % 100).cast("string")
    )
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = (
        skewed.filter("key <> '7'").groupBy("key").agg(F.min("id").alias("first"))
    )
    salt = Salt.of_rows(skewed, ["key"], rows_per_lane=300)
    assert rows(salt.join(skewed, lookup_df, ["id"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_only_hot_key_is_salted_and_buckets_are_balanced(skewed):
    salt = Salt.of_rows(skewed, ["key"], rows_per_lane=500)
    assert list(salt.lanes.values()) == [20]
    assert (
        max(rows(salt.scatter(skewed, ["id"]).groupBy("key", "lane").count(), "count"))
        < 600
    )


def test_dedup_key_audit_handles_hot_key(skewed):
    trade_columns = {
        "type": F.lit("trade"),
        "symbol": F.lit("AAA"),
        "price": F.lit(1.0),
        "volume": F.lit(1.0),
    }
    trades_df = skewed.withColumns(trade_columns).withColumn(
        "event_ts", NOON_MS + F.col("id")
    )
    assert rows(trade_audits.audit_dedup_keys(trades_df)) == [
        ("AAA", 30_000, 30_000, 400, 0, 29_600)
    ]
