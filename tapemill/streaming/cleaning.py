"""Trade stream cleaning: validation, late-data filtering and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions.clock import truncate_millis, event_time
from tapemill.functions.numbers import normalize_negative_zero
from tapemill.operators.messages import decode_trades
from tapemill.operators.trades import (
    TRADE_IDENTITY_COLUMNS,
    WATERMARK_COLUMN,
    is_usable,
)
from tapemill.sources.topics import Feed
from tapemill.streaming.runtime import StreamSettings, start_query


def is_streamable(settings: StreamSettings) -> Column:
    """Return a predicate for valid decoded trades whose event time is not too far in the future."""
    if settings.max_lead_seconds is None:
        return is_usable()
    return is_usable() & (
        F.col("event_ts")
        <= F.unix_millis("appended_at") + settings.max_lead_seconds * 1_000
    )


def extract_usable_trades(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    """Decode messages and return the key columns and arrival time of each valid trade."""
    normalized_cols = [
        normalize_negative_zero(F.col(name)).alias(name) for name in ("price", "volume")
    ]
    trades = decode_trades(messages).filter(is_streamable(settings))
    return trades.select("symbol", "event_ts", *normalized_cols, "appended_at")


def clean_trades(messages: DataFrame, settings: StreamSettings) -> DataFrame:
    """Return valid, deduplicated, on-time trades, using one watermark for all symbols.

    The watermark is the maximum event time of all previous micro-batches, truncated to the second, minus
    the allowed lateness. Trades at or before it are dropped even if their bar is still open, and older
    deduplication state is evicted.

    Streaming deduplication has no partial aggregation before the shuffle, so a heavily duplicated trade
    would skew one task. Trades are therefore deduplicated twice: per input partition, then globally.
    """
    # Spark's initial watermark is the Unix epoch. Adding 1 ms keeps trades from that second and
    # affects no other comparison, since all times are truncated to whole seconds.
    watermark_time = F.timestamp_millis(
        truncate_millis(F.col("event_ts"), "second") + 1
    )
    return (
        extract_usable_trades(messages, settings)
        .withColumn(WATERMARK_COLUMN, watermark_time)
        .withColumn("lane", F.spark_partition_id())
        .withWatermark(WATERMARK_COLUMN, f"{settings.lateness_seconds} seconds")
        .dropDuplicates([*TRADE_IDENTITY_COLUMNS, WATERMARK_COLUMN, "lane"])
        .drop("lane")
        .dropDuplicates([*TRADE_IDENTITY_COLUMNS, WATERMARK_COLUMN])
    )


def start_clean_trades(
    topic: Feed, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that appends each accepted trade to a Parquet directory exactly once."""

    def transform(messages: DataFrame) -> DataFrame:
        trades = clean_trades(messages, settings)
        return trades.select(
            *TRADE_IDENTITY_COLUMNS, event_time("event_ts").alias("event_time")
        )

    return start_query("clean_trades", topic, settings, output_path, transform)
