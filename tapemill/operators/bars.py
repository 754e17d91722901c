"""Build OHLCV bars from deduplicated trades, in batch or streaming mode.

Bars are built in two steps. A *summary* holds only mergeable aggregates, which allows partial aggregation
before the shuffle and rolling up short bars into longer ones. :func:`finalise_bars` then derives
the ratios. Windows are aligned to the UTC epoch, and a window without trades has no bar.

Timestamp ties are broken by price: the lowest is the open and the highest is the close. Timestamps are
truncated to seconds by default; ``precision="millisecond"`` gives the true first and last trade.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.functions import market
from tapemill.functions.clock import (
    MINUTE,
    truncate_millis,
    event_time,
    period_start,
    utc_date,
)
from tapemill.operators.trades import WATERMARK_COLUMN

# Value of the ``src`` column in rows written by this library.
WRITER_LABEL = "tapemill"


def price_range() -> list[Column]:
    """Return aggregate expressions for ``high`` and ``low``, including zero-volume trades."""
    return [F.max("price").alias("high"), F.min("price").alias("low")]


def activity() -> list[Column]:
    """Return aggregate expressions for ``volume``, ``trade_count`` and ``notional`` (traded value)."""
    return [
        F.sum("volume").alias("volume"),
        F.count("*").alias("trade_count"),
        F.sum(F.col("price") * F.col("volume")).alias("notional"),
    ]


def with_vwap(totals: DataFrame) -> DataFrame:
    """Replace the ``notional`` column from :func:`activity` with ``vwap``."""
    return totals.withColumn(
        "vwap", market.vwap(F.col("notional"), F.col("volume"))
    ).drop("notional")


def open_close_prices(precision: str) -> tuple[Column, Column]:
    """Return aggregate expressions for the open and close prices of a group of trades."""
    tick = F.struct(
        truncate_millis(F.col("event_ts"), precision).alias("time"), "price"
    )
    return F.min(tick)["price"], F.max(tick)["price"]


def summarise_trades(
    trades: DataFrame,
    durations: Sequence[int],
    precision: str = "second",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Summarise trades by symbol, duration (in seconds) and window in a single aggregation."""
    trade_time = event_time("event_ts")
    group_keys = [
        "symbol",
        "duration_s",
        period_start(trade_time, F.col("duration_s")).alias("window_start"),
    ]
    expanded = _with_durations(trades, durations)
    if trades.isStreaming:
        # Spark only evicts state and finalises results when grouping by a window on the watermark column.
        group_keys.append(F.window(WATERMARK_COLUMN, f"{math.lcm(*durations)} seconds"))
    all_times_tied = precision == "second" and max(durations) == 1
    open_price, close_price = (
        (F.min("price"), F.max("price"))
        if all_times_tied
        else open_close_prices(precision)
    )
    last_event_ts = event_time(F.max("event_ts"), precision).alias("last_event_ts")
    aggregates = [
        open_price.alias("open"),
        *price_range(),
        close_price.alias("close"),
        *activity(),
        last_event_ts,
        *extra,
    ]
    return expanded.groupBy(*group_keys).agg(*aggregates).drop("window")


def roll_up_summaries(
    summaries: DataFrame, durations: Sequence[int], extra: Sequence[Column] = ()
) -> DataFrame:
    """Roll up summaries of one duration into longer durations, which must be multiples of it."""
    expanded = _with_durations(
        summaries.withColumnRenamed("window_start", "part_start"), durations
    )
    window_start = period_start("part_start", F.col("duration_s")).alias("window_start")
    return expanded.groupBy("symbol", "duration_s", window_start).agg(
        F.min_by("open", "part_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "part_start").alias("close"),
        *[F.sum(name).alias(name) for name in ("volume", "trade_count", "notional")],
        F.max("last_event_ts").alias("last_event_ts"),
        *extra,
    )


def finalise_bars(summaries: DataFrame) -> DataFrame:
    """Convert summaries to bars by adding the date, window end, VWAP, relative price change and writer label."""
    return with_vwap(summaries).withColumns(
        {
            "bucket_date": utc_date("window_start"),
            "window_end": F.timestamp_seconds(
                F.unix_seconds("window_start") + F.col("duration_s")
            ),
            "pct_change_1m": F.when(
                F.col("duration_s") == MINUTE,
                market.relative_change(F.col("open"), F.col("close")),
            ),
            "src": F.lit(WRITER_LABEL),
        }
    )


def build_bars(
    trades: DataFrame, durations: Sequence[int], precision: str = "second"
) -> DataFrame:
    """Build bars for each duration in seconds, identified by ``duration_s``, in a single scan of the trades."""
    if trades.isStreaming or len(durations) == 1:
        return finalise_bars(summarise_trades(trades, durations, precision))
    return finalise_bars(
        roll_up_summaries(
            summarise_trades(trades, [math.gcd(*durations)], precision), durations
        )
    )


def second_bars(trades: DataFrame, precision: str = "second") -> DataFrame:
    """Build rows for the one-second bar table."""
    return build_bars(trades, [1], precision).select(*schemas.BAR.names)


def build_minute_bars(trades: DataFrame, precision: str = "second") -> DataFrame:
    """Build rows for the one-minute bar table."""
    return build_bars(trades, [MINUTE], precision).select(*schemas.MINUTE_BAR.names)


def build_daily_bars(minute_bars: DataFrame) -> DataFrame:
    """Aggregate stored minute bars into daily bars with volatility, ignoring nulls."""

    def time_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("window_start"))

    open_price = F.min_by("open", time_if_not_null("open"))
    close_price = F.max_by("close", time_if_not_null("close"))
    return minute_bars.groupBy("symbol", "bucket_date").agg(
        F.count("*").alias("bars"),
        open_price.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        close_price.alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        market.vwap(
            F.sum(market.priced_notional()), F.sum(market.priced_volume())
        ).alias("vwap"),
        market.relative_change(open_price, close_price).alias("pct_change"),
        F.sqrt(F.sum(market.parkinson_variance())).alias("day_vol"),
    )


def _with_durations(df: DataFrame, durations: Sequence[int]) -> DataFrame:
    if not durations or min(durations) < 1:
        raise ValueError(
            f"bar durations must be positive numbers of seconds, not {durations}"
        )
    unique_durations = sorted(set(durations))
    return df.withColumn(
        "duration_s",
        (
            F.lit(unique_durations[0])
            if len(unique_durations) == 1
            else F.explode(F.lit(unique_durations))
        ),
    )
