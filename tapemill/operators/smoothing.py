"""Exponential moving averages (EMAs), computed in parallel over the full, untruncated history.

The recurrence ``s = decay * s + (1 - decay) * x`` is linear, so each block of bars can compute a partial
EMA starting from zero. The true EMA is that plus the block's initial value, decayed by the number of
steps into the block. Only one small summary per block has to be processed sequentially.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.clock import MINUTE, MINUTES_PER_DAY, period_index
from tapemill.functions.market import relative_change

# Limits the block size so that ``decay ** -steps`` stays below ``exp(_MAX_GROWTH)``.
_MAX_GROWTH = 250


def compute_exponential_indicators(
    bars: DataFrame, fast_span: int = 12, slow_span: int = 26, risk_decay: float = 0.94
) -> DataFrame:
    """Compute fast and slow EMAs of the close, and the EWMA volatility of open-to-close returns."""
    change = relative_change(F.col("open"), F.col("close"))
    series = {
        f"ema_{span}": (F.col("close"), 1 - 2 / (span + 1))
        for span in (fast_span, slow_span)
    }
    valid_bars = bars.filter((F.col("open") > 0) & (F.col("close") > 0))
    smoothed = compute_emas(
        valid_bars, {**series, "variance": (change * change, risk_decay)}
    )
    return smoothed.select(
        "symbol", "window_start", *series, F.sqrt("variance").alias("ewma_vol")
    )


def compute_emas(
    bars: DataFrame, series: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Compute the per-symbol EMA of each named ``(value, decay)`` series at every minute bar.

    Each bar counts as one step regardless of time gaps, and each EMA is seeded with its first value.
    """
    decays = {name: decay for name, (_, decay) in series.items()}
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError(f"decays must lie strictly between 0 and 1, not {decays}")
    block_minutes = max(
        1, min(MINUTES_PER_DAY, int(_MAX_GROWTH / -math.log(min(decays.values()))))
    )
    values = bars.select(
        "symbol",
        "window_start",
        period_index("window_start", block_minutes * MINUTE).alias("block"),
        *[value.alias(name) for name, (value, _) in series.items()],
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("window_start")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    steps = values.withColumn("step", F.row_number().over(block_window))
    steps = steps.withColumns(
        {f"{name}_fade": F.pow(decay, "step") for name, decay in decays.items()}
    )
    steps = steps.withColumns(
        {
            f"{name}_own": F.sum(
                (1 - decay) * F.col(name) / F.col(f"{name}_fade")
            ).over(cumulative_window)
            * F.col(f"{name}_fade")
            for name, decay in decays.items()
        }
    )
    emas = [
        (F.col(f"{name}_own") + F.col(f"{name}_fade") * F.col(f"{name}_opening")).alias(
            name
        )
        for name in series
    ]
    return steps.join(
        _compute_block_initial_emas(steps, list(series)), ["symbol", "block"]
    ).select("symbol", "window_start", *emas)


def _compute_block_initial_emas(steps: DataFrame, names: list[str]) -> DataFrame:
    """Compute each block's initial EMAs by folding over the symbol's ordered block summaries."""
    summaries = steps.groupBy("symbol", "block").agg(
        *[F.min_by(name, "step").alias(name) for name in names],
        *[
            F.max_by(f"{name}_{suffix}", "step").alias(f"{name}_{suffix}")
            for name in names
            for suffix in ("own", "fade")
        ],
    )
    symbol_blocks = summaries.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*summaries.drop("symbol").columns))).alias(
            "blocks"
        )
    )

    def compute_initial_values(name: str) -> Column:
        def append_next_ema(acc: Column, block: Column) -> Column:
            return F.array_append(
                acc,
                block[f"{name}_own"] + block[f"{name}_fade"] * F.element_at(acc, -1),
            )

        return F.aggregate("blocks", F.array(F.get("blocks", 0)[name]), append_next_ema)

    initial_emas = symbol_blocks.select(
        "symbol",
        "blocks.block",
        *[compute_initial_values(name).alias(f"{name}_opening") for name in names],
    )
    return initial_emas.select(
        "symbol", F.inline(F.arrays_zip(*initial_emas.drop("symbol").columns))
    )
