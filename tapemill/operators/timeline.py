"""Window operations over long time series, partitioned so that no task holds a full history.

A window over ``partitionBy("symbol")`` sends all of a hot symbol's rows to one task. These helpers
also partition by day (at most 1,440 rows) and carry over only what the next day needs.
Input must have at most one row per ``symbol`` and minute, with the minute in ``window_start``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions.clock import DAY, MINUTE, MINUTES_PER_DAY, period_index


def with_cross_day_windows(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look up to ``before`` minutes back and ``after`` ahead, across day boundaries.

    Rows within that range of midnight are replicated to the adjacent day, so one shuffle is enough. ``build_columns``
    receives a window ordered by ``minute``. The ``minute`` and ``day`` columns, both epoch-based, are also added.
    """
    minute = F.col("minute")
    target_days = F.sequence(
        _to_epoch_day(minute - after), _to_epoch_day(minute + before)
    )
    replicated = df.withColumn(
        "minute", period_index("window_start", MINUTE)
    ).withColumn("day", F.explode(target_days))
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    return replicated.withColumns(build_columns(day_window)).filter(
        F.col("day") == _to_epoch_day(minute)
    )


def with_forward_fill(
    df: DataFrame, output_column: str, value: Column, include_own: bool = True
) -> DataFrame:
    """Add ``output_column`` by forward-filling each symbol's last non-null ``value``, with no lookback limit.

    Output of :func:`with_cross_day_windows` is already partitioned by ``day`` and is not shuffled again.
    """
    df_with_day = (
        df
        if "day" in df.columns
        else df.withColumn("day", period_index("window_start", DAY))
    )
    df_with_day = df_with_day.withColumn("carried", value)
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_null_ts = F.when(F.col("carried").isNotNull(), F.col("window_start"))
    initial_values = (
        df_with_day.groupBy("symbol", "day")
        .agg(F.max_by("carried", non_null_ts).alias("closing"))
        .select(
            "symbol",
            "day",
            F.last("closing", ignorenulls=True)
            .over(prior_days_window)
            .alias("opening"),
        )
    )
    day_window = Window.partitionBy("symbol", "day").orderBy("window_start")
    fill_window = day_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    return (
        df_with_day.withColumn(
            output_column, F.last("carried", ignorenulls=True).over(fill_window)
        )
        .join(initial_values, ["symbol", "day"])
        .withColumn(output_column, F.coalesce(output_column, "opening"))
        .drop("carried", "opening")
    )


def compute_exclusive_prefix_max(
    df: DataFrame, block_sizes: Sequence[int]
) -> DataFrame:
    """For each distinct integer ``position``, return the maximum ``value`` at any lower position as ``peak``.

    Positions are grouped into blocks of the first size, blocks into groups of the second, and so on.
    Each window partition covers one block, and only the top-level blocks are sorted in a single task.
    """
    max_values = df.groupBy("position").agg(F.max("value").alias("value"))
    preceding_window = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not block_sizes:
        return max_values.select(
            "position", F.max("value").over(preceding_window).alias("peak")
        )
    df_with_block = max_values.withColumn(
        "block", F.floor(F.col("position") / block_sizes[0])
    )
    block_prefix_max = compute_exclusive_prefix_max(
        df_with_block.select(F.col("block").alias("position"), "value"), block_sizes[1:]
    )
    return (
        df_with_block.withColumn(
            "inner_peak", F.max("value").over(preceding_window.partitionBy("block"))
        )
        .join(block_prefix_max.withColumnRenamed("position", "block"), "block")
        .select("position", F.greatest("inner_peak", "peak").alias("peak"))
    )


def _to_epoch_day(minute: Column) -> Column:
    return F.floor(minute / MINUTES_PER_DAY)
