"""Datasets for the dashboard's tape, charts and stat panels, computed for all symbols and days at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.market import parkinson_volatility
from tapemill.operators.reads import SYMBOL_DAY, get_latest_per_day

# Number of latest bars per day shown by each panel type.
TAPE_ROWS = 500
SECOND_POINTS = 2_000
MINUTE_POINTS = 1_000


def tape(second_bars: DataFrame, limit: int = TAPE_ROWS) -> DataFrame:
    """Return the latest stored one-second bars per symbol and day, numbered newest first."""
    return get_latest_per_day(second_bars, limit).select(
        *SYMBOL_DAY,
        "row_no",
        F.col("window_start").alias("time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )


def build_chart_feeds(second_bars: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Return all chart series in long format, keeping points with null values."""
    minute_series = {
        f"{name}_1m": F.col(name) for name in ("close", "volume", "vwap", "trade_count")
    }
    return _unpivot_to_points(
        second_bars, SECOND_POINTS, {"close_1s": F.col("close")}
    ).unionByName(
        _unpivot_to_points(
            minute_bars,
            MINUTE_POINTS,
            {**minute_series, "vol_1m": parkinson_volatility()},
        )
    )


def build_snapshot(minute_bars: DataFrame, depth: int = MINUTE_POINTS) -> DataFrame:
    """Return the latest non-null close, price change, VWAP and volume per symbol and day."""

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("window_start")))

    return (
        get_latest_per_day(minute_bars, depth)
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.max("window_start").alias("last_bar"),
            last_non_null("close").alias("last_close"),
            last_non_null("pct_change_1m").alias("last_pct_change"),
            last_non_null("vwap").alias("last_vwap"),
            last_non_null("volume").alias("last_volume"),
        )
    )


def _unpivot_to_points(
    bars: DataFrame, depth: int, series: dict[str, Column]
) -> DataFrame:
    points = [
        F.struct(
            F.lit(name).alias("series"),
            F.col("window_start").alias("time"),
            value.cast("double").alias("value"),
        )
        for name, value in series.items()
    ]
    return get_latest_per_day(bars, depth).select(
        *SYMBOL_DAY, F.inline(F.array(*points))
    )
