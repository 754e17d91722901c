"""Audit the trade topic for message loss, key skew and late-arriving trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.clock import DAY, MINUTE
from tapemill.functions.numbers import bit
from tapemill.operators.messages import decode_trades
from tapemill.operators.skew import Salt
from tapemill.operators.timeline import compute_exclusive_prefix_max
from tapemill.operators.trades import TRADE_IDENTITY_COLUMNS, is_usable
from tapemill.sources.scratch import materialize, staged

OFFSETS_PER_BLOCK = 2**20

_MICROS_PER_SECOND = 1_000_000


def audit_offsets(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report offset gaps and key skew per topic partition.

    Tasks first pack their offsets into 64-bit masks. Gaps are found within a mask, then between the
    masks of a block, then between blocks, so that no task has to sort a whole topic partition.
    """
    mask_ranges = _build_offset_bitmask_ranges(messages).withColumn(
        "block", F.floor(F.col("first_offset") / offsets_per_block)
    )
    partition_ranges = _merge_ranges(
        _merge_ranges(mask_ranges, "topic_partition", "block"), "topic_partition"
    )
    is_null_key = F.col("key").isNull()
    key_stats = (
        messages.groupBy("topic_partition", "key")
        .count()
        .groupBy("topic_partition")
        .agg(
            F.sum("count").alias("messages"),
            F.sum(F.when(is_null_key, F.col("count")).otherwise(0)).alias("null_keys"),
            F.max(F.when(is_null_key, 0).otherwise(F.col("count"))).alias(
                "top_key_messages"
            ),
        )
    )
    return key_stats.join(partition_ranges, "topic_partition").select(
        "topic_partition",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias(
            "lost_messages"
        ),
        "longest_gap",
        "null_keys",
        "top_key_messages",
    )


def lateness_sweep(messages: DataFrame, watermark_delays: Sequence[int]) -> DataFrame:
    """Count the trades a stream could drop, and the minute bars affected, for each watermark delay in seconds.

    A trade is at risk if a trade of any symbol that is newer by at least the delay arrived strictly before it.
    """
    arrivals = (
        decode_trades(messages)
        .filter(is_usable())
        .groupBy(*TRADE_IDENTITY_COLUMNS)
        .agg(F.min("appended_at").alias("arrival"))
    )
    arrival_micros = F.unix_micros("arrival")
    event_second = F.floor(F.col("event_ts") / 1_000)
    with staged(
        arrivals.select(
            "symbol", arrival_micros.alias("position"), event_second.alias("second")
        ),
        "arrivals",
    ) as trades:
        return materialize(_count_at_risk(trades, watermark_delays), "lateness-sweep")


def _count_at_risk(trades: DataFrame, watermark_delays: Sequence[int]) -> DataFrame:
    prior_max_event_times = compute_exclusive_prefix_max(
        trades.withColumnRenamed("second", "value"), (_MICROS_PER_SECOND, DAY)
    )
    lateness = F.col("peak") - F.col("second")
    bars = (
        Salt.of_rows(trades, ["position"])
        .join(trades, prior_max_event_times, by=["symbol", "second"])
        .groupBy("symbol", F.floor(F.col("second") / MINUTE))
        .agg(
            F.count("*").alias("trades"),
            F.array(
                *[F.count_if(lateness >= delay) for delay in watermark_delays]
            ).alias("at_risk"),
        )
    )
    totals = [
        F.struct(
            F.lit(delay).alias("allowance_s"),
            _sum_or_zero(F.col("trades")).alias("total_trades"),
            _sum_or_zero(F.col("at_risk")[i]).alias("at_risk_trades"),
            F.count_if(F.col("at_risk")[i] > 0).alias("at_risk_bars"),
        )
        for i, delay in enumerate(watermark_delays)
    ]
    return bars.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def _build_offset_bitmask_ranges(messages: DataFrame) -> DataFrame:
    """Derive the range and internal gaps of each group of 64 offsets from the binary digits of its bitmask."""
    offset = F.col("topic_offset")
    bitmasks = messages.groupBy(
        "topic_partition", offset.bitwiseAND(~63).alias("base")
    ).agg(F.bin(F.bit_or(bit(offset.bitwiseAND(63)))).alias("digits"))
    trimmed_bits = F.btrim("digits", F.lit("0"))
    last_offset = F.col("base") + (F.length("digits") - 1)
    zero_runs = F.array_remove(F.split(trimmed_bits, "1"), "")
    return bitmasks.select(
        "topic_partition",
        (last_offset - (F.length(trimmed_bits) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        F.size(zero_runs).alias("gaps"),
        F.coalesce(F.length(F.array_max(zero_runs)), F.lit(0)).alias("longest_gap"),
    )


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's disjoint offset ranges into one, counting gaps both within and between ranges."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    gap_size = F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1
    return (
        ranges.withColumn("missing", gap_size)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("missing") > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", "missing")).alias("longest_gap"),
        )
    )


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
