"""Models fitted to the stored minute bars and the trade archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.models import anomalies, clusters, forecasts, garch
from tapemill.operators.trades import distinct_trades
from tapemill.sources.datasets import read_dataset

TRAINING_END = datetime(2025, 3, 6, 12, tzinfo=UTC)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol, for use in volatility-adjusted alert thresholds."""
    return garch.fit_garch(_read_minute_bars(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, split_time: datetime = TRAINING_END
) -> DataFrame:
    """Forecast next-minute volatility from ``split_time`` onward, training on earlier bars."""
    return forecasts.forecast_volatility(_read_minute_bars(spark, data_dir), split_time)


def signal_likelihood(
    spark: SparkSession, data_dir: str, split_time: datetime = TRAINING_END
) -> DataFrame:
    """Predict next-minute alert probability from ``split_time`` onward, training on earlier bars."""
    return forecasts.forecast_alerts(_read_minute_bars(spark, data_dir), split_time)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by activity, trade size and volatility."""
    return clusters.cluster_symbols(_read_minute_bars(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archived trade for price, size and timing anomalies relative to its symbol."""
    return anomalies.score_trades(
        distinct_trades(read_dataset(spark, data_dir, "trades"))
    )


def _read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_bars_1m")
