"""Per-bar, cumulative intraday and rolling indicators for one-minute bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions import market
from tapemill.operators.timeline import with_cross_day_windows


def compute_minute_indicators(bars: DataFrame) -> DataFrame:
    """Return each bar's VWAP and Parkinson volatility, neither rounded nor annualised."""
    return bars.select(
        "symbol",
        "bucket_date",
        "window_start",
        "window_end",
        F.col("vwap").alias("vwap_1m"),
        market.parkinson_volatility().alias("vol_1m"),
    )


def compute_running_day_totals(bars: DataFrame) -> DataFrame:
    """Compute cumulative volume, VWAP, high and low since midnight UTC. Each symbol-day has at most 1,440 bars."""
    day_window = Window.partitionBy("symbol", "bucket_date").orderBy("window_start")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return bars.select(
        "symbol",
        "bucket_date",
        "window_start",
        F.coalesce(F.sum("volume").over(cumulative_window), F.lit(0.0)).alias(
            "day_volume"
        ),
        _vwap_over(cumulative_window).alias("day_vwap"),
        F.max("high").over(cumulative_window).alias("day_high"),
        F.min("low").over(cumulative_window).alias("day_low"),
    )


def compute_trailing_indicators(bars: DataFrame, minutes: int = 20) -> DataFrame:
    """Compute mean close, VWAP and volatility over a trailing window of ``minutes``, without filling gaps."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rangeBetween(1 - minutes, Window.currentRow)
        return {
            "bars": F.count("*").over(rolling_window).cast("int"),
            "mean_close": F.avg("close").over(rolling_window),
            f"vwap_{minutes}m": _vwap_over(rolling_window),
            f"vol_{minutes}m": F.sqrt(F.avg("variance").over(rolling_window)),
        }

    bars_with_variance = bars.withColumn("variance", market.parkinson_variance())
    return with_cross_day_windows(
        bars_with_variance, build_rolling_columns, before=minutes - 1
    ).select(
        "symbol",
        "window_start",
        "bars",
        "mean_close",
        f"vwap_{minutes}m",
        f"vol_{minutes}m",
    )


def _vwap_over(window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum(market.priced_notional()).over(window),
        F.sum(market.priced_volume()).over(window),
    )
