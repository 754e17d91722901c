"""Bars, indicators and signals computed from the trade archive."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.functions.clock import DAY, HOUR, MINUTE
from tapemill.operators import bars, indicators, signals, trade_audits
from tapemill.operators.trades import distinct_trades
from tapemill.sources.datasets import read_dataset

LONG_DURATIONS = (5 * MINUTE, 15 * MINUTE, HOUR, DAY)


def bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-second OHLCV bars with VWAP.

    Trades within a second tie on time and are ordered by price, so open equals low and close equals high.
    """
    return bars.second_bars(_read_distinct_trades(spark, data_dir))


def bars_1s_millisecond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-second bars, using millisecond timestamps to determine the open and close."""
    return bars.second_bars(_read_distinct_trades(spark, data_dir), "millisecond").drop(
        "src"
    )


def bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLCV bars with VWAP and the open-to-close change."""
    return bars.build_minute_bars(_read_distinct_trades(spark, data_dir))


def bars_multi_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute, 15-minute, hourly and daily bars."""
    metric_columns = ("open", "high", "low", "close", "volume", "trade_count", "vwap")
    bars_df = bars.build_bars(_read_distinct_trades(spark, data_dir), LONG_DURATIONS)
    return bars_df.select(
        "duration_s", "symbol", "window_start", "window_end", *metric_columns
    )


def indicators_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP and Parkinson volatility for each minute bar."""
    return indicators.compute_minute_indicators(bars_1m(spark, data_dir))


def signals_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a signal for each minute bar with an absolute price change of at least 1%."""
    return signals.generate_signals(bars_1m(spark, data_dir))


def time_precision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how truncating trade timestamps to seconds affects minute bars and signals."""
    return trade_audits.compute_precision_bias(_read_distinct_trades(spark, data_dir))


def _read_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_trades(read_dataset(spark, data_dir, "trades"))
