"""Analytics over the stored minute bars and signals."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.operators import (
    bars,
    correlation,
    gaps,
    indicators,
    reports,
    returns,
    signals,
    smoothing,
)
from tapemill.sources.datasets import read_dataset

THRESHOLDS = (0.0025, 0.005, 0.01, 0.02, 0.05)
HORIZON_MINUTES = (1, 5, 15)


def bars_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute bars into daily bars with volatility, for use once the raw trades have expired."""
    return bars.build_daily_bars(_read_minute_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers, losers and most traded symbols."""
    return reports.build_leaderboards(_read_minute_bars(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical volume per five-minute interval of the day."""
    return reports.compute_volume_profile(_read_minute_bars(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of up to an hour in each symbol's bars and count the feed-wide outage minutes in each."""
    return gaps.find_gaps(_read_minute_bars(spark, data_dir))


def bars_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the close across gaps of up to an hour in each symbol's minute series."""
    return gaps.fill_gaps(_read_minute_bars(spark, data_dir))


def running_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP, volume, high and low per symbol and day."""
    return indicators.compute_running_day_totals(_read_minute_bars(spark, data_dir))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close, VWAP and volatility over a trailing 20-minute window."""
    return indicators.compute_trailing_indicators(_read_minute_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-bar exponential moving averages of the close, and EWMA volatility."""
    return smoothing.compute_exponential_indicators(_read_minute_bars(spark, data_dir))


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts raised and the reverting moves missed per symbol and candidate threshold."""
    return signals.sweep_thresholds(_read_minute_bars(spark, data_dir), THRESHOLDS)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored alerts by computing their 1-, 5- and 15-minute forward returns."""
    alerts = read_dataset(spark, data_dir, "stored_signals")
    return signals.compute_forward_returns(
        alerts, _read_minute_bars(spark, data_dir), HORIZON_MINUTES
    )


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to the index fund from one-minute returns."""
    return returns.compute_index_betas(_read_minute_bars(spark, data_dir))


def return_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by return correlation."""
    return correlation.find_top_peers(_read_minute_bars(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols with strongly correlated returns, for grouping related alerts."""
    return correlation.find_correlated_groups(_read_minute_bars(spark, data_dir))


def _read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_bars_1m")
