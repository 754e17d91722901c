"""Validation and deduplication of trade records for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.clock import event_time, is_epoch_ms, utc_date
from tapemill.functions.market import trade_key
from tapemill.functions.numbers import is_finite

# Records that match on these columns are duplicates, regardless of their key or source.
TRADE_IDENTITY_COLUMNS = ("symbol", "event_ts", "price", "volume")

# The event-time column on which a trade stream's watermark is defined.
WATERMARK_COLUMN = "watermark_time"


def is_trade_with_valid_time() -> Column:
    """Check that a record has type ``trade`` and a valid epoch-millisecond timestamp."""
    return (F.col("type") == "trade") & is_epoch_ms(F.col("event_ts"))


def is_usable() -> Column:
    """Check that a record can be aggregated into bars. Unlike the trade contract, this allows negative values."""
    return (
        is_trade_with_valid_time()
        & F.col("symbol").isNotNull()
        & is_finite(F.col("price"))
        & is_finite(F.col("volume"))
    )


def mark_usable(records: DataFrame) -> DataFrame:
    """Add the ``event_time`` and ``usable`` columns."""
    return records.withColumns(
        {
            "event_time": event_time("event_ts"),
            "usable": F.coalesce(is_usable(), F.lit(False)),
        }
    )


def distinct_trades(records: DataFrame) -> DataFrame:
    """Return deduplicated usable trades. Shuffling on all identity columns avoids skew from busy symbols."""
    return records.filter(is_usable()).select(*TRADE_IDENTITY_COLUMNS).distinct()


def deduplicate_by_key(records: DataFrame) -> DataFrame:
    """Keep the earliest-ingested usable record per input key and second, with the record count in ``copies``.

    Keys are treated as opaque. Null keys are derived from the trade's values, so that distinct trades
    without a key are not treated as duplicates.
    """
    sort_key = F.struct(
        F.col("ingest_ts").isNull().alias("no_ingest_ts"),
        "ingest_ts",
        F.col("source").isNull().alias("no_source"),
        "source",
        "event_ts",
        "symbol",
        "price",
        "volume",
    )
    return (
        records.filter(is_usable())
        .groupBy(
            F.coalesce("key", trade_key()).alias("key"),
            event_time("event_ts").alias("event_time"),
        )
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .select(
            "key",
            "event_time",
            *[
                f"first.{name}"
                for name in (*TRADE_IDENTITY_COLUMNS, "source", "ingest_ts")
            ],
            "copies",
        )
    )


def to_archive_rows(trades: DataFrame) -> DataFrame:
    """Convert distinct trades to the raw trade table schema, rebuilding each key from the trade's values."""
    event_time_col = event_time("event_ts")
    return trades.select(
        "symbol",
        utc_date(event_time_col).alias("bucket_date"),
        event_time_col.alias("event_time"),
        "price",
        "volume",
        trade_key().alias("key"),
    )


def from_archive_rows(archive_rows: DataFrame) -> DataFrame:
    """Convert raw trade table rows to trades. Only the key preserves the millisecond timestamp."""
    event_ts = F.split_part("key", F.lit("|"), F.lit(-3)).cast("long")
    return archive_rows.withColumn("event_ts", event_ts).select(*TRADE_IDENTITY_COLUMNS)


def merge_sources(live: DataFrame, replay: DataFrame) -> DataFrame:
    """Union and deduplicate live and replayed trades, counting each trade's occurrences per source."""
    all_trades = live.select(
        *TRADE_IDENTITY_COLUMNS, F.lit(True).alias("is_live")
    ).unionByName(replay.select(*TRADE_IDENTITY_COLUMNS, F.lit(False).alias("is_live")))
    source_counts = all_trades.groupBy(*TRADE_IDENTITY_COLUMNS).agg(
        F.count_if("is_live").alias("live_copies"),
        F.count_if(~F.col("is_live")).alias("replay_copies"),
    )
    seen_in = (
        F.when(F.col("replay_copies") == 0, "live")
        .when(F.col("live_copies") == 0, "replay")
        .otherwise("both")
    )
    return source_counts.withColumn("seen_in", seen_in)
