"""Additional streaming views of trades: sliding-window VWAP, latest trade per symbol and activity sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions.clock import MINUTE, event_time, utc_date
from tapemill.operators.bars import activity, price_range, with_vwap
from tapemill.operators.trades import WATERMARK_COLUMN
from tapemill.session import overridden
from tapemill.sources.store import AnyStore
from tapemill.sources.tables import LAST_TRADES, SLIDING_VWAP
from tapemill.sources.topics import Feed
from tapemill.streaming.cleaning import clean_trades, extract_usable_trades
from tapemill.streaming.runtime import Batch, EmitMode, StreamSettings, start_query

# Merge session windows within each partition first, so a hot symbol shuffles only a few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sliding_vwap(
    topic: Feed,
    store: AnyStore,
    settings: StreamSettings,
    seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> StreamingQuery:
    """Start a query that upserts the VWAP of each sliding window, including windows that are still open."""

    def transform(messages: DataFrame) -> DataFrame:
        window = F.window(
            WATERMARK_COLUMN, f"{seconds} seconds", f"{slide_seconds} seconds"
        )
        trades = clean_trades(messages, settings)
        agg_df = with_vwap(
            trades.groupBy("symbol", window).agg(*price_range(), *activity())
        )
        start = F.col("window.start")
        end = F.col("window.end")
        window_cols = {
            "bucket_date": utc_date(start),
            "window_start": start,
            "window_end": end,
        }
        return agg_df.withColumns(window_cols).drop("window")

    def upsert_batch(batch: Batch) -> None:
        store.upsert(SLIDING_VWAP, batch.rows)

    return start_query(
        "sliding_vwap",
        topic,
        settings,
        upsert_batch,
        transform,
        EmitMode.CHANGED_WINDOWS,
    )


def start_last_trades(
    topic: Feed, store: AnyStore, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts the latest trade per symbol, breaking ties by highest price, then volume.

    ``max`` is unaffected by duplicates and arrival order, so late data is kept and state is one row per symbol.
    """

    def transform(messages: DataFrame) -> DataFrame:
        latest_trade = F.max(F.struct("event_ts", "price", "volume"))
        return (
            extract_usable_trades(messages, settings)
            .groupBy("symbol")
            .agg(
                F.timestamp_millis(latest_trade["event_ts"]).alias("last_time"),
                latest_trade["price"].alias("last_price"),
                latest_trade["volume"].alias("last_volume"),
            )
        )

    def upsert_batch(batch: Batch) -> None:
        store.upsert(LAST_TRADES, batch.rows)

    return start_query(
        "last_trades",
        topic,
        settings,
        upsert_batch,
        transform,
        EmitMode.CHANGED_WINDOWS,
    )


def read_last_trade_snapshot(store: AnyStore) -> DataFrame:
    """Return the latest trade per symbol with ``idle_ms``, its lag behind the latest trade overall.

    Any new trade can change ``idle_ms`` for every symbol, so it is computed on read rather than stored.
    """
    snapshot_df = store.read(LAST_TRADES).select(*LAST_TRADES.schema.names)
    latest_time = snapshot_df.select(F.max("last_time")).scalar()
    return snapshot_df.withColumn(
        "idle_ms", F.unix_millis(latest_time) - F.unix_millis("last_time")
    )


def start_activity_spells(
    topic: Feed, output_path: str, settings: StreamSettings, pause_seconds: int = 30
) -> StreamingQuery:
    """Start a query that sessionizes trades by symbol and appends finalized sessions to a Parquet directory.

    A session ends after an inactivity gap longer than ``pause_seconds``.
    """

    def transform(messages: DataFrame) -> DataFrame:
        window = F.session_window(WATERMARK_COLUMN, f"{pause_seconds} seconds")
        first = event_time(F.min("event_ts"))
        last = event_time(F.max("event_ts"))
        trades = clean_trades(messages, settings)
        agg_df = trades.groupBy("symbol", window).agg(
            first.alias("first_time"), last.alias("last_time"), *activity()
        )
        return with_vwap(agg_df).drop("session_window")

    with overridden(topic.spark, _MERGE_BEFORE_SHUFFLE):
        return start_query(
            "activity_spells",
            topic,
            settings,
            output_path,
            transform,
            EmitMode.FINAL_WINDOWS,
        )
