"""Fit a GARCH(1,1) volatility model per symbol (Bollerslev, 1986) using variance targeting.

Each time series is split into chunks that are scored independently, so no task holds a whole series.
The likelihood is maximised by a coarse grid search, which avoids getting stuck in a local optimum,
followed by finer grids around each symbol's best parameters.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.clock import DAY, period_index
from tapemill.models import garch_chunks
from tapemill.models.garch_chunks import UNIT, discounted_sums, compute_losses
from tapemill.sources.scratch import materialize

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(garch_chunks)

# (step, radius) of each grid, in thousandths. Each grid includes the best parameters from the previous one.
_GRIDS = ((50, UNIT), (10, 50), (1, 5))

_LOSS_SCHEMA = (
    "symbol string, chunk long, alpha long, beta long, loss double, next_ratio double"
)


def fit_garch(
    bars: DataFrame, min_observations: int = 50, days_per_chunk: int = 128
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol by maximum mean log-likelihood (``score``) and forecast ``next_vol``."""
    chunks = _build_chunks(bars, days_per_chunk)
    history = _with_chunk_history(chunks).where(
        (F.col("observations") >= min_observations) & (F.col("mean_square") > 0)
    )
    symbol_stats = history.where(F.size("earlier_lengths") == 0).select(
        "symbol", "observations", "mean_square"
    )
    grid_centres = history.withColumns({"alpha": F.lit(0), "beta": F.lit(0)})
    for step, radius in _GRIDS:
        best_params = _grid_search(
            chunks.select("symbol", "chunk", "squares").join(
                grid_centres, ["symbol", "chunk"]
            ),
            step,
            radius,
        )
        grid_centres = history.join(
            best_params.select("symbol", "alpha", "beta"), "symbol"
        )
    return symbol_stats.join(best_params, "symbol").select(
        *symbol_stats.columns,
        (F.col("alpha") / UNIT).alias("alpha"),
        (F.col("beta") / UNIT).alias("beta"),
        (-(F.ln("mean_square") + F.col("loss") / F.col("observations")) / 2).alias(
            "score"
        ),
        F.sqrt(F.col("mean_square") * F.col("next_ratio")).alias("next_vol"),
    )


def _build_chunks(bars: DataFrame, days_per_chunk: int) -> DataFrame:
    """Collect time-ordered squared returns and their summary statistics per symbol and chunk of days."""
    squared_return = F.col("pct_change_1m") * F.col("pct_change_1m")
    chunks = (
        bars.where(F.col("pct_change_1m").isNotNull())
        .groupBy(
            "symbol", period_index("window_start", days_per_chunk * DAY).alias("chunk")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("window_start", squared_return.alias("square")))
            )["square"].alias("squares"),
            F.count("*").alias("length"),
            F.sum(squared_return).alias("total"),
        )
    )
    chunks_with_sums = chunks.withColumn(
        "sums", F.pandas_udf(discounted_sums, "array<double>")("squares")
    )
    return materialize(chunks_with_sums, "garch-chunks")


def _with_chunk_history(chunks: DataFrame) -> DataFrame:
    """Return symbol-level statistics and preceding chunks' summaries for each chunk. Only summaries are shuffled."""
    symbol_window = Window.partitionBy("symbol").orderBy("chunk")
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select(
        "symbol",
        "chunk",
        F.sum("length").over(full_window).alias("observations"),
        (F.sum("total").over(full_window) / F.sum("length").over(full_window)).alias(
            "mean_square"
        ),
        F.collect_list("length").over(preceding_window).alias("earlier_lengths"),
        F.collect_list("sums").over(preceding_window).alias("earlier_sums"),
    )


def _grid_search(chunks: DataFrame, step: int, radius: int) -> DataFrame:
    """Return the ``(alpha, beta)`` grid point with the lowest loss for each symbol."""

    def score_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples():
                yield compute_losses(chunk, step, radius)

    return (
        chunks.mapInPandas(score_chunks, _LOSS_SCHEMA)
        .groupBy("symbol", "alpha", "beta")
        .agg(
            F.sum("loss").alias("loss"),
            F.max_by("next_ratio", "chunk").alias("next_ratio"),
        )
        .groupBy("symbol")
        .agg(F.min(F.struct("loss", "alpha", "beta", "next_ratio")).alias("best"))
        .select("symbol", "best.*")
    )
