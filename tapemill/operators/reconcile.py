"""Reconcile stored tables against each other and against their earlier versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.functions.clock import MINUTE, period_start
from tapemill.operators.bars import roll_up_summaries, finalise_bars
from tapemill.operators.signals import (
    DEFAULT_THRESHOLD,
    filter_change_alerts,
    meets_threshold,
)


def reconcile_bars(second_bars: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Return minutes where the minute bar does not match its one-second bars, e.g. after a bad restart.

    One-second bars expire sooner, so minutes before the oldest of them are not compared.
    """
    totals = F.struct(
        F.sum("trade_count").alias("trades"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )
    minute = period_start("window_start", MINUTE).alias("window_start")
    second_totals = second_bars.groupBy("symbol", minute).agg(totals.alias("seconds"))
    earliest_minute = second_bars.select(
        period_start(F.min("window_start"), MINUTE)
    ).scalar()
    minute_totals = minute_bars.filter(F.col("window_start") >= earliest_minute).select(
        "symbol",
        "window_start",
        F.struct(F.col("trade_count").alias("trades"), "high", "low").alias("minute"),
    )
    mismatch_type = (
        F.when(F.col("minute").isNull(), "no_minute_bar")
        .when(F.col("seconds").isNull(), "no_second_bars")
        .when(F.col("seconds") != F.col("minute"), "differs")
    )
    metrics = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("trades", "high", "low")
        for side in ("seconds", "minute")
    ]
    return (
        second_totals.join(minute_totals, ["symbol", "window_start"], "full")
        .select("symbol", "window_start", mismatch_type.alias("problem"), *metrics)
        .filter(F.col("problem").isNotNull())
    )


def rebuild_incomplete_minute_bars(
    second_bars: DataFrame, minute_bars: DataFrame
) -> DataFrame:
    """Rebuild minute bars from one-second bars where the stored bar is missing or has a lower trade count.

    This happens when a stream loses its checkpoint and overwrites a bar with only the remainder of
    its minute. Minutes containing an incomplete one-second bar are not rebuilt.
    """
    metrics = F.array(
        "open", "high", "low", "close", "volume", "trade_count", "notional"
    )
    summaries = second_bars.withColumn(
        "notional",
        F.when(F.col("volume") == 0, 0.0).otherwise(F.col("vwap") * F.col("volume")),
    )
    is_complete = F.every(F.forall(metrics, F.isnotnull)).alias("intact")
    rebuilt = finalise_bars(
        roll_up_summaries(summaries, [MINUTE], extra=[is_complete]).filter("intact")
    )
    stored_counts = minute_bars.select(
        "symbol", "window_start", F.col("trade_count").alias("stored_count")
    )
    return (
        rebuilt.join(stored_counts, ["symbol", "window_start"], "left")
        .filter(F.col("trade_count") > F.coalesce("stored_count", F.lit(0)))
        .select(*schemas.MINUTE_BAR.names)
    )


def find_unrepaired_minutes(
    second_bars: DataFrame, minute_bars: DataFrame
) -> DataFrame:
    """Return the minutes that still fail reconciliation after a repair, each with a ``reason``."""
    is_undercounted = F.col("seconds_trades") > F.coalesce("minute_trades", F.lit(0))
    reason = (
        F.when(F.col("problem") == "no_second_bars", "no_second_bars")
        .when(~is_undercounted, "no_trades_to_add")
        .otherwise("incomplete_seconds")
    )
    return reconcile_bars(second_bars, minute_bars).select(
        "symbol", "window_start", reason.alias("reason")
    )


def reconcile_signals(
    signals: DataFrame, minute_bars: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return change alerts that are missing, spurious or inconsistent with the stored bars."""
    alerts = filter_change_alerts(signals).select(
        "symbol",
        "ts",
        F.col("pct_change").alias("signal_change"),
        F.lit(True).alias("has_signal"),
    )
    bars = minute_bars.select(
        "symbol",
        F.col("window_start").alias("ts"),
        F.col("pct_change_1m").alias("bar_change"),
        meets_threshold(F.col("pct_change_1m"), threshold).alias("bar_fires"),
    )
    mismatch_type = (
        F.when(
            F.col("has_signal").isNull(), F.when(F.col("bar_fires"), "missing_signal")
        )
        .when(F.col("bar_fires").isNull(), "no_bar")
        .when(~F.col("bar_fires"), "not_firing")
        .when(~F.col("signal_change").eqNullSafe(F.col("bar_change")), "differs")
    )
    return (
        alerts.join(bars, ["symbol", "ts"], "full")
        .select(
            "symbol",
            "ts",
            mismatch_type.alias("problem"),
            "signal_change",
            "bar_change",
        )
        .filter(F.col("problem").isNotNull())
    )


def with_write_outcome(
    after: DataFrame, before: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Add an ``outcome`` column marking each row as ``inserted``, ``replaced`` or ``kept`` since ``before``."""
    previous_writes = before.select(
        *key_columns, F.col("written_at").alias("first_written_at")
    )
    outcome = (
        F.when(F.col("first_written_at").isNull(), "inserted")
        .when(F.col("first_written_at") == F.col("written_at"), "kept")
        .otherwise("replaced")
    )
    return after.join(previous_writes, key_columns, "left").select(
        *after.columns, outcome.alias("outcome")
    )


def build_expiry_report(after: DataFrame, before: DataFrame) -> DataFrame:
    """Summarise expired and retained rows for each date in the ``before`` snapshot."""
    before_stats = before.groupBy("bucket_date").agg(F.count("*").alias("rows_before"))
    after_stats = after.groupBy("bucket_date").agg(
        F.count("*").alias("rows_kept"),
        F.count_distinct("symbol").alias("symbols_kept"),
        F.min("written_at").alias("oldest_write"),
    )
    return (
        before_stats.join(after_stats, "bucket_date", "left")
        .fillna(0, ["rows_kept", "symbols_kept"])
        .select(
            "bucket_date",
            (F.col("rows_before") - F.col("rows_kept")).alias("rows_expired"),
            "rows_kept",
            "symbols_kept",
            "oldest_write",
        )
    )
