"""Per-batch metrics that count each trade stream message as invalid, late, duplicate or accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions.clock import truncate_millis
from tapemill.operators.messages import decode_trades
from tapemill.sources.topics import Feed, Topic
from tapemill.streaming.cleaning import clean_trades, is_streamable
from tapemill.streaming.ledger import Ledger
from tapemill.streaming.runtime import Batch, StreamSettings, start_query

_COUNT_FIELDS = ("received", "unusable", "late", "accepted")
_METRIC_FIELDS = ("first_arrival_ms", "cutoff_ms", "newest_ms", *_COUNT_FIELDS)


def start_accounting(
    topic: Feed, accounts: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that publishes metrics for each micro-batch to ``accounts``.

    Each batch is the union of all received messages and the trades accepted by ``clean_trades``. Counting
    these rows is exact, whereas Spark's built-in dropped-rows metric is inaccurate when tasks are retried.
    """
    ledger = Ledger(accounts, *_METRIC_FIELDS)

    def transform(messages: DataFrame) -> DataFrame:
        time_ms = F.when(
            is_streamable(settings), truncate_millis(F.col("event_ts"), "second")
        )
        received_df = decode_trades(messages).select(
            "appended_at", time_ms.alias("time_ms"), F.lit(False).alias("is_accepted")
        )
        accepted_df = clean_trades(messages, settings).select(
            F.lit(True).alias("is_accepted")
        )
        return received_df.unionByName(accepted_df, allowMissingColumns=True)

    def record_batch_metrics(batch: Batch) -> None:
        prev_max_event_ms = F.lit(ledger.before(batch.id).get("newest_ms")).cast("long")
        watermark_ms = prev_max_event_ms - settings.lateness_seconds * 1_000
        is_message = ~F.col("is_accepted")
        time_ms = F.col("time_ms")
        metrics_df = batch.rows.agg(
            F.unix_millis(F.min("appended_at")).alias("first_arrival_ms"),
            watermark_ms.alias("cutoff_ms"),
            F.greatest(F.max(time_ms), prev_max_event_ms).alias("newest_ms"),
            F.count_if(is_message).alias("received"),
            F.count_if(is_message & time_ms.isNull()).alias("unusable"),
            F.count_if(time_ms <= watermark_ms).alias("late"),
            F.count_if("is_accepted").alias("accepted"),
        )
        ledger.record(batch.id, batch.segment, **metrics_df.first().asDict())

    return start_query("accounting", topic, settings, record_batch_metrics, transform)


def read_batch_metrics(accounts: Topic) -> DataFrame:
    """Return one row per micro-batch with its first arrival time, watermark and message counts by outcome."""
    duplicate_count = (
        F.col("received") - F.col("unusable") - F.col("late") - F.col("accepted")
    )
    metrics_df = Ledger(accounts, *_METRIC_FIELDS).read()
    return metrics_df.select(
        "batch_id",
        F.timestamp_millis("first_arrival_ms").alias("first_arrival"),
        F.timestamp_millis("cutoff_ms").alias("cutoff"),
        *_COUNT_FIELDS,
        duplicate_count.alias("repeated"),
    )
