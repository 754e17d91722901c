"""The market job with a side output that quarantines late and future-dated trades instead of dropping them."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill import schemas
from tapemill.functions.clock import truncate_millis
from tapemill.operators.messages import decode_trades
from tapemill.operators.trades import TRADE_IDENTITY_COLUMNS, to_archive_rows, is_usable
from tapemill.session import run_concurrently
from tapemill.sources.tables import TRADES_RAW
from tapemill.sources.topics import Feed, Topic, to_headers, header
from tapemill.streaming.cleaning import clean_trades, is_streamable
from tapemill.streaming.ledger import Ledger
from tapemill.streaming.market import MarketOutputs, query_name
from tapemill.streaming.runtime import Batch, EmitMode, start_query

FUTURE = "future"
LATE = "late"
UNUSABLE = "unusable"
IN_TIME = "in_time"

_MESSAGE_STATUSES = (UNUSABLE, FUTURE, LATE, IN_TIME)
_PARTITION_OFFSET_COLUMNS = ("topic_partition", "topic_offset")


def start_screened_job(
    topic: Feed,
    outputs: MarketOutputs,
    quarantine_topic: Topic,
    metrics_topic: Topic,
    keep_trades: bool = False,
) -> StreamingQuery:
    """Start the market job, sending rejected trades to ``quarantine_topic`` and batch counts to ``metrics_topic``.

    Quarantined messages keep their key and value, with the reason, source partition and offset in the headers.
    A trade that exceeds ``max_lead_seconds`` is future-dated and does not advance the watermark. With
    ``keep_trades``, on-time trades are upserted into the raw trade table, which is needed to correct bars later.
    """
    settings = outputs.settings
    ledger = _create_metrics_ledger(metrics_topic)

    def transform(messages: DataFrame) -> DataFrame:
        updated_bars = outputs.bars_of(clean_trades(messages, settings)).select(
            F.struct("*").alias("bar")
        )
        status = (
            F.when(is_streamable(settings), IN_TIME)
            .when(is_usable(), FUTURE)
            .otherwise(UNUSABLE)
        )
        decoded_df = decode_trades(
            messages.withColumn("message", F.struct(*schemas.MESSAGE.names))
        )
        received_df = decoded_df.select(
            "message", *TRADE_IDENTITY_COLUMNS, status.alias("reason")
        )
        return updated_bars.unionByName(received_df, allowMissingColumns=True)

    def write_batch(batch: Batch) -> None:
        prev_max_event_ms = F.lit(ledger.before(batch.id).get("newest_ms")).cast("long")
        reason = F.col("reason")
        time_ms = truncate_millis(F.col("event_ts"), "second")
        is_late = (reason == IN_TIME) & (
            time_ms <= prev_max_event_ms - settings.lateness_seconds * 1_000
        )
        classified_df = batch.rows.withColumn(
            "reason", F.when(is_late, LATE).otherwise(reason)
        )
        metrics = classified_df.agg(
            F.greatest(
                F.max(F.when(reason == IN_TIME, time_ms)), prev_max_event_ms
            ).alias("newest_ms"),
            *[
                F.count_if(reason == status).alias(status)
                for status in _MESSAGE_STATUSES
            ],
        ).first()
        writes = [
            partial(
                outputs.write,
                replace(
                    batch, rows=batch.rows.filter("bar IS NOT NULL").select("bar.*")
                ),
            )
        ]
        if metrics[FUTURE] or metrics[LATE]:
            rejected_df = classified_df.filter(reason.isin(FUTURE, LATE)).select(
                "message.*", "reason"
            )
            messages = rejected_df.select(
                "key", "value", to_headers("reason", *_PARTITION_OFFSET_COLUMNS)
            )
            writes.append(partial(quarantine_topic.publish, messages, batch.segment))
        if keep_trades:
            trades = (
                classified_df.filter(reason == IN_TIME)
                .select(*TRADE_IDENTITY_COLUMNS)
                .distinct()
            )
            writes.append(
                partial(outputs.store.upsert, TRADES_RAW, to_archive_rows(trades))
            )
        run_concurrently(
            topic.spark,
            *writes,
            partial(ledger.record, batch.id, batch.segment, **metrics.asDict()),
        )

    name = f"screened-{query_name(outputs.specs)}"
    return start_query(
        name, topic, settings, write_batch, transform, EmitMode.CHANGED_WINDOWS
    )


def read_quarantined_trades(quarantine_topic: Topic) -> DataFrame:
    """Return the quarantined trades with their rejection ``reason`` and source partition and offset."""
    position_cols = [header(name, "long") for name in _PARTITION_OFFSET_COLUMNS]
    messages = quarantine_topic.read(headers=True).select(
        "key", "value", header("reason"), *position_cols
    )
    return decode_trades(messages).select(
        "reason", *_PARTITION_OFFSET_COLUMNS, *TRADE_IDENTITY_COLUMNS
    )


def read_screening_metrics(metrics_topic: Topic) -> DataFrame:
    """Return one row per micro-batch with counts of invalid, future-dated, late and on-time messages."""
    return _create_metrics_ledger(metrics_topic).read().drop("newest_ms")


def _create_metrics_ledger(metrics_topic: Topic) -> Ledger:
    return Ledger(metrics_topic, "newest_ms", *_MESSAGE_STATUSES)
