"""Plans that run the streaming jobs until the captured trade topic is fully consumed.

The capture is replayed either as a single backlog, in which no record is late, or as one delivery per
arrival hour, in which case earlier hours set the watermark for later ones.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill import schemas
from tapemill.functions.clock import (
    HOUR,
    MINUTE,
    event_time,
    period_index,
    period_start,
)
from tapemill.jobs.maintenance import merge_late_trades
from tapemill.operators import changelog
from tapemill.operators.changelog import BAR_KEY
from tapemill.operators.messages import decode
from tapemill.plans.sandbox import Sandbox
from tapemill.sources import tables
from tapemill.sources.datasets import dataset_feed, read_dataset
from tapemill.sources.tables import TableSpec
from tapemill.sources.topics import Feed, Topic
from tapemill.streaming import accounting, boards, captures, market, screening
from tapemill.streaming.catch_up import catch_up, with_state_for_cap
from tapemill.streaming.cleaning import start_clean_trades
from tapemill.streaming.runtime import StreamSettings, await_all_queries

STOP_AT = datetime(2025, 3, 13, 22, 0, 30, tzinfo=UTC)

_BAR_FIGURES = ("open", "high", "low", "close", "volume", "trade_count", "vwap")


def stream_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over hourly deliveries and join its five outputs by symbol and minute."""
    sandbox = Sandbox(spark, "market-job")
    store = sandbox.store
    signals_topic = sandbox.topic("signals")
    _replay_hourly(
        sandbox,
        data_dir,
        lambda topic, settings: market.start_market_job(
            topic, store, signals_topic, settings
        ),
    )

    def build_signal_flags(signals: DataFrame, output_col: str) -> DataFrame:
        return signals.select(
            "symbol", F.col("ts").alias("window_start"), F.lit(True).alias(output_col)
        )

    minute_start = period_start("window_start", MINUTE).alias("window_start")
    second_bar_counts = (
        store.read(tables.BARS_1S)
        .groupBy("symbol", minute_start)
        .agg(F.count("*").alias("second_bars"))
    )
    return (
        store.read(tables.BARS_1M)
        .select(*BAR_KEY, "open", "close", "volume", "trade_count")
        .join(second_bar_counts, BAR_KEY, "left")
        .join(
            store.read(tables.INDICATORS_1M).select(*BAR_KEY, "vol_1m"), BAR_KEY, "left"
        )
        .join(
            build_signal_flags(store.read(tables.SIGNALS), "signal_stored"),
            BAR_KEY,
            "left",
        )
        .join(
            build_signal_flags(
                _read_signal_messages(signals_topic), "signal_published"
            ),
            BAR_KEY,
            "left",
        )
        .fillna(False, ["signal_stored", "signal_published"])
    )


def stream_bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return the one-second bars table."""
    return _stream_backlog_to_table(spark, data_dir, tables.BARS_1S)


def stream_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return the one-minute bars table."""
    return _stream_backlog_to_table(spark, data_dir, tables.BARS_1M)


def stream_indicators_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return the per-minute VWAP and volatility table."""
    return _stream_backlog_to_table(spark, data_dir, tables.INDICATORS_1M)


def stream_signals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return the alerts stored for finalized minute windows."""
    sandbox, backlog, settings = _prepare_backlog_run(spark, data_dir, "signal-table")
    await_all_queries(market.start_signals(backlog, sandbox.store, None, settings))
    return sandbox.store.read(tables.SIGNALS).drop("written_at")


def stream_signals_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return the decoded alert messages published for finalized minute windows."""
    sandbox, backlog, settings = _prepare_backlog_run(spark, data_dir, "signal-topic")
    signals_topic = sandbox.topic("signals")
    await_all_queries(market.start_signals(backlog, None, signals_topic, settings))
    return _read_signal_messages(signals_topic)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return VWAP over five-minute windows that slide every minute."""
    sandbox, backlog, settings = _prepare_backlog_run(spark, data_dir, "sliding-vwap")
    await_all_queries(boards.start_sliding_vwap(backlog, sandbox.store, settings))
    return sandbox.store.read(tables.SLIDING_VWAP).drop("bucket_date", "written_at")


def stream_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each symbol's latest trade and its staleness."""
    sandbox, backlog, settings = _prepare_backlog_run(spark, data_dir, "last-trade")
    await_all_queries(boards.start_last_trades(backlog, sandbox.store, settings))
    return boards.read_last_trade_snapshot(sandbox.store)


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closed session windows, separated by more than 30 seconds of inactivity."""
    sandbox, backlog, settings = _prepare_backlog_run(spark, data_dir, "activity")
    await_all_queries(
        boards.start_activity_spells(backlog, sandbox.path("spells"), settings)
    )
    return sandbox.read("spells", schemas.ACTIVITY_SESSION)


def stream_trades_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly deliveries and return the deduplicated trades, dropping late arrivals."""
    sandbox = Sandbox(spark, "clean-trades")
    output_path = sandbox.path("clean")
    _replay_hourly(
        sandbox,
        data_dir,
        lambda topic, settings: start_clean_trades(topic, output_path, settings),
    )
    return sandbox.read("clean", schemas.CLEAN_TRADE)


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unusable, late, accepted and duplicate messages in each hourly delivery."""
    sandbox = Sandbox(spark, "accounting")
    metrics_topic = sandbox.topic("accounts")
    _replay_hourly(
        sandbox,
        data_dir,
        lambda topic, settings: accounting.start_accounting(
            topic, metrics_topic, settings
        ),
    )
    delivery_hour = period_start("first_arrival", HOUR).alias("delivery_hour")
    count_cols = ("received", "unusable", "late", "accepted", "repeated")
    return accounting.read_batch_metrics(metrics_topic).select(
        delivery_hour, "cutoff", *count_cols
    )


def stream_bar_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly deliveries and read every minute bar revision back from the changelog."""
    sandbox = Sandbox(spark, "bar-changelog")
    changelog_topic = sandbox.topic("changes")
    _replay_hourly(
        sandbox,
        data_dir,
        lambda topic, settings: market.start_bar_changelog(
            topic, changelog_topic, settings
        ),
    )
    return changelog.with_bar(
        changelog.decode_revisions(changelog_topic.read())
    ).select(
        *BAR_KEY,
        period_start("emitted_at", HOUR).alias("delivery_hour"),
        *[f"bar.{name}" for name in _BAR_FIGURES],
        (
            F.col("update_id") == F.max("update_id").over(Window.partitionBy(*BAR_KEY))
        ).alias("is_latest"),
    )


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stream up to ``stop_at``, restart from the checkpoint to process the rest, and return the minute bars."""
    sandbox = Sandbox(spark, "restart")
    topic = sandbox.topic("trades")
    settings = StreamSettings.backlog(sandbox.checkpoints)
    for delivery in captures.stage_deliveries(
        _read_captured_messages(spark, data_dir), F.col("appended_at") >= stop_at
    ):
        topic.adopt(delivery)
        await_all_queries(
            market.start_bar_tables(
                topic, sandbox.store, settings, specs=[tables.BARS_1M]
            )
        )
    return sandbox.store.read(tables.BARS_1M).select(*BAR_KEY, *_BAR_FIGURES)


def stream_capped_catch_up(
    spark: SparkSession, data_dir: str, start: str = "earliest"
) -> DataFrame:
    """Catch up with a rate limit of 5,000 messages per five-second trigger, upserting minute bars.

    Returns one progress row per trigger with counts of unusable, late, duplicate and accepted messages.
    Messages count as late only if they were already late when they reached the topic. The rate limit
    determines the runtime: about one second per thousand messages.
    """
    sandbox = Sandbox(spark, "catch-up")
    settings = StreamSettings(
        sandbox.checkpoints, start=start, trigger="5 seconds", max_rows=5_000
    )
    topic = sandbox.topic("trades")
    captures.restore_backlog(_read_captured_messages(spark, data_dir), topic)
    return catch_up(
        topic,
        sandbox.store,
        sandbox.topic("progress"),
        with_state_for_cap(spark, settings),
    )


def stream_future_trade_guard(
    spark: SparkSession,
    data_dir: str,
    max_lead_seconds: int = 30,
    lateness_seconds: int = 30,
) -> DataFrame:
    """Build minute bars from a topic with clock skew, and report future-dated, late and accepted counts per minute."""
    sandbox = Sandbox(spark, "future-guard")
    settings = StreamSettings.on_arrival(sandbox.checkpoints)
    settings = replace(
        settings, max_lead_seconds=max_lead_seconds, lateness_seconds=lateness_seconds
    )
    outputs = market.MarketOutputs(
        sandbox.store,
        None,
        settings,
        market.MarketRules(signals=False),
        [tables.BARS_1M],
    )
    quarantined = _run_hourly_screening(sandbox, data_dir, "misdated_messages", outputs)
    quarantine_counts = quarantined.groupBy(
        "symbol", period_start(event_time("event_ts"), MINUTE).alias("window_start")
    ).agg(
        F.count_if(F.col("reason") == screening.FUTURE).alias("future_messages"),
        F.count_if(F.col("reason") == screening.LATE).alias("late_messages"),
    )
    minute_bars = sandbox.store.read(tables.BARS_1M).select(
        *BAR_KEY, "trade_count", "open", "close", "volume"
    )
    return quarantine_counts.join(minute_bars, BAR_KEY, "full").fillna(
        0, ["future_messages", "late_messages", "trade_count"]
    )


def stream_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine late trades, merge them into the store after the session, and return the changed bars and alerts."""
    sandbox = Sandbox(spark, "late-correction")
    store = sandbox.store
    specs = [tables.BARS_1M, tables.INDICATORS_1M]
    settings = StreamSettings.on_arrival(sandbox.checkpoints)
    outputs = market.MarketOutputs(store, None, settings, market.MarketRules(), specs)
    quarantined = _run_hourly_screening(
        sandbox, data_dir, "trade_messages", outputs, keep_trades=True
    )
    outputs.close_session()
    corrections = merge_late_trades(
        quarantined.filter(F.col("reason") == screening.LATE), store, second_bars=False
    )
    corrected_bars = corrections.join(store.read(tables.BARS_1M), BAR_KEY)
    return corrected_bars.select(
        *BAR_KEY, "added_trades", "open", "close", "volume", "trade_count", "alert"
    )


def _stream_backlog_to_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    sandbox, backlog, settings = _prepare_backlog_run(spark, data_dir, spec.name)
    await_all_queries(
        market.start_bar_tables(backlog, sandbox.store, settings, specs=[spec])
    )
    return sandbox.store.read(spec).drop("written_at")


def _prepare_backlog_run(
    spark: SparkSession, data_dir: str, run_name: str
) -> tuple[Sandbox, Feed, StreamSettings]:
    sandbox = Sandbox(spark, run_name)
    return (
        sandbox,
        dataset_feed(spark, data_dir, "trade_messages"),
        StreamSettings.backlog(sandbox.checkpoints),
    )


def _replay_hourly(
    sandbox: Sandbox,
    data_dir: str,
    start: Callable[[Feed, StreamSettings], StreamingQuery],
    dataset_name: str = "trade_messages",
) -> None:
    topic = sandbox.topic("trades")
    messages = read_dataset(sandbox.spark, data_dir, dataset_name)
    deliveries = captures.stage_deliveries(messages, period_index("appended_at", HOUR))
    captures.play(
        deliveries,
        topic,
        [start(topic, StreamSettings.on_arrival(sandbox.checkpoints))],
    )


def _run_hourly_screening(
    sandbox: Sandbox,
    data_dir: str,
    dataset_name: str,
    outputs: market.MarketOutputs,
    keep_trades: bool = False,
) -> DataFrame:
    """Run the screened job over a captured dataset and return the quarantined trades."""
    quarantine_topic = sandbox.topic("set-aside")
    metrics_topic = sandbox.topic("accounts")

    def start_query(topic: Feed, _: StreamSettings) -> StreamingQuery:
        return screening.start_screened_job(
            topic, outputs, quarantine_topic, metrics_topic, keep_trades
        )

    _replay_hourly(sandbox, data_dir, start_query, dataset_name)
    return screening.read_quarantined_trades(quarantine_topic)


def _read_captured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trade_messages")


def _read_signal_messages(topic: Topic) -> DataFrame:
    return decode(topic.read(), schemas.SIGNAL_MESSAGE).select(
        "message_key", *schemas.SIGNAL_MESSAGE.names
    )
