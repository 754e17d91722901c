"""Detect and fill gaps in minute series, and distinguish feed outages from trading inactivity."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions.clock import MINUTE, minute_start, period_index
from tapemill.functions.numbers import bit
from tapemill.operators.skew import prepare_for_aqe_skew_join
from tapemill.operators.timeline import with_forward_fill, with_cross_day_windows

# Longer intervals without bars are treated as market closures rather than gaps.
MAX_GAP_MINUTES = 60

_MINUTES_PER_HOUR = 60


def find_gaps(bars: DataFrame, max_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Find gaps between consecutive bars and count their outage minutes, in which no symbol has a bar.

    Minutes with feed activity are stored as one bitmask per hour, so each gap is joined to the
    hours it overlaps rather than to individual minutes.
    """
    minute = period_index("window_start", MINUTE)
    activity_masks = bars.groupBy(_hour_of(minute).alias("hour")).agg(
        F.bit_or(bit(F.pmod(minute, F.lit(_MINUTES_PER_HOUR)))).alias("alive")
    )
    gaps = _with_gap_length(bars, max_minutes).filter(F.col("missing_minutes") > 0)
    first_minute = F.col("minute") + 1
    last_minute = F.col("minute") + F.col("missing_minutes")
    gap_hours = gaps.withColumn(
        "hour", F.explode(F.sequence(_hour_of(first_minute), _hour_of(last_minute)))
    )
    hour_start = F.col("hour") * _MINUTES_PER_HOUR
    start_bit = F.greatest(first_minute - hour_start, F.lit(0))
    end_bit = F.least(last_minute + 1 - hour_start, F.lit(_MINUTES_PER_HOUR))
    gap_mask = bit(end_bit) - bit(start_bit)
    outage_mask = gap_mask.bitwiseAND(F.bitwise_not(F.coalesce("alive", F.lit(0))))
    return (
        gap_hours.join(prepare_for_aqe_skew_join(activity_masks), "hour", "left")
        .groupBy("symbol", "day", "minute", "missing_minutes")
        .agg(F.sum(F.bit_count(outage_mask)).cast("int").alias("outage_minutes"))
        .select(
            "symbol",
            minute_start(first_minute).alias("gap_start"),
            minute_start(last_minute + 1).alias("gap_end"),
            "missing_minutes",
            "outage_minutes",
        )
    )


def fill_gaps(bars: DataFrame, max_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Build a continuous chart series by forward-filling the close with zero volume, without look-ahead."""
    forward_filled = with_forward_fill(
        _with_gap_length(bars, max_minutes), "close", F.col("close")
    )
    expanded = forward_filled.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "missing_minutes"))
    )
    is_filled = F.col("step") > 0
    return expanded.select(
        "symbol",
        minute_start(F.col("minute") + F.col("step")).alias("window_start"),
        "close",
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def _with_gap_length(bars: DataFrame, max_minutes: int) -> DataFrame:
    """Add the length of the gap after each bar, or 0 before a market closure and after the last bar."""

    def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
        gap_length = F.lead("minute").over(window) - F.col("minute") - 1
        return {
            "missing_minutes": F.when(gap_length <= max_minutes, gap_length)
            .otherwise(0)
            .cast("int")
        }

    return with_cross_day_windows(bars, build_gap_columns, after=max_minutes + 1)


def _hour_of(minute: Column) -> Column:
    return F.floor(minute / _MINUTES_PER_HOUR)
