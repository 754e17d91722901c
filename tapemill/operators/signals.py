"""Alerts on large one-minute price moves, and reports for evaluating and tuning them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.functions.clock import MINUTE, minute_start, period_index
from tapemill.functions.market import relative_change
from tapemill.functions.text import is_empty
from tapemill.operators.messages import encode

SIGNAL_TYPE = "pct_change"
DEFAULT_THRESHOLD = 0.01
MESSAGE_DECIMALS = 6


def meets_threshold(change: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return whether the absolute, unrounded change is at least the threshold. Nulls evaluate to false."""
    return F.coalesce(F.abs(change) >= threshold, F.lit(False))


def signal_type(stored_type: Column) -> Column:
    """Return a stored alert's type, defaulting to ``SIGNAL_TYPE`` when it is missing."""
    return F.when(is_empty(stored_type), SIGNAL_TYPE).otherwise(stored_type)


def filter_change_alerts(signals: DataFrame) -> DataFrame:
    """Return the stored alerts raised by the price change rule."""
    return signals.filter(signal_type(F.col("type")) == SIGNAL_TYPE)


def generate_signals(
    bars: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Generate a signal for each minute bar that moved at least ``threshold`` from open to close."""
    triggering_bars = bars.filter(meets_threshold(F.col("pct_change_1m"), threshold))
    renamed = triggering_bars.withColumnsRenamed(
        {"window_start": "ts", "pct_change_1m": "pct_change"}
    )
    return renamed.withColumn("type", F.lit(SIGNAL_TYPE)).select(*schemas.SIGNAL.names)


def encode_signals(signals: DataFrame) -> DataFrame:
    """Encode signals as messages keyed by symbol. The change is rounded here only; tables keep full precision."""
    rounded = signals.withColumn("pct_change", F.round("pct_change", MESSAGE_DECIMALS))
    return encode(rounded, "symbol", schemas.SIGNAL_MESSAGE)


def sweep_thresholds(bars: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count, per symbol, the alerts each threshold would raise and the moves it would miss because they revert.

    All thresholds are evaluated in one pass over the bars; rows are exploded only after the aggregation.
    """
    open_price = F.col("open")
    moves = bars.filter(open_price > 0).dropna(subset=["high", "low", "close"])
    moves = moves.select(
        "symbol",
        relative_change(open_price, F.col("close")).alias("change"),
        F.greatest(
            relative_change(open_price, F.col("high")),
            -relative_change(open_price, F.col("low")),
        ).alias("reach"),
    )
    change = F.col("change")
    threshold_aggs = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count("*").alias("bars"),
            F.count_if(change >= threshold).alias("up_signals"),
            F.count_if(change <= -threshold).alias("down_signals"),
            F.count_if(
                (F.col("reach") >= threshold) & (F.abs(change) < threshold)
            ).alias("reverted"),
        )
        for threshold in thresholds
    ]
    counts = (
        moves.groupBy("symbol")
        .agg(F.array(*threshold_aggs).alias("tallies"))
        .select("symbol", F.inline("tallies"))
    )
    return counts.withColumn(
        "signal_share", (F.col("up_signals") + F.col("down_signals")) / F.col("bars")
    )


def compute_forward_returns(
    signals: DataFrame, bars: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute each alert's forward return to the last positive close within each horizon, given in minutes.

    The range join is binned by the longest horizon, so each alert joins to at most two bins of bars.
    """
    bin_minutes = max(horizons)
    minute = F.col("minute")
    exit_minute = F.col("exit_minute")
    entries = (
        filter_change_alerts(signals)
        .filter((F.col("close") > 0) & (F.col("pct_change") != 0))
        .select(
            "symbol",
            "ts",
            "close",
            "pct_change",
            period_index("ts", MINUTE).alias("minute"),
        )
        .withColumn(
            "span",
            F.explode(
                F.sequence(
                    F.floor((minute + 1) / bin_minutes),
                    F.floor(minute / bin_minutes) + 1,
                )
            ),
        )
    )
    exits = bars.filter(F.col("close") > 0).select(
        "symbol",
        period_index("window_start", bin_minutes * MINUTE).alias("span"),
        period_index("window_start", MINUTE).alias("exit_minute"),
        F.col("close").alias("exit_close"),
    )

    def build_exit_agg(horizon: int) -> Column:
        eligible_minute = F.when(
            exit_minute.between(minute + 1, minute + horizon), exit_minute
        )
        return F.struct(
            F.lit(horizon).alias("horizon_min"),
            minute_start(F.max(eligible_minute)).alias("exit_start"),
            relative_change(
                F.col("close"), F.max_by("exit_close", eligible_minute)
            ).alias("forward_return"),
        )

    sign_product = F.signum("forward_return") * F.signum("pct_change")
    outcome = (
        F.when(sign_product > 0, "continued")
        .when(sign_product < 0, "reversed")
        .when(sign_product == 0, "flat")
    )
    return (
        entries.join(exits, ["symbol", "span"], "left")
        .groupBy("symbol", "ts", "close", "pct_change")
        .agg(F.array(*map(build_exit_agg, horizons)).alias("exits"))
        .select("symbol", "ts", "pct_change", F.inline("exits"))
        .withColumn("outcome", outcome.otherwise("no_data"))
        .drop("pct_change")
    )
