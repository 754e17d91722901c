"""One-minute log returns, and their beta and correlation against the index."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapemill.operators.timeline import with_cross_day_windows

INDEX_SYMBOL = "ZQIDX"

# Minimum number of overlapping minutes for a meaningful beta or correlation.
MIN_COMMON_MINUTES = 20


def compute_minute_returns(bars: DataFrame) -> DataFrame:
    """Return ``(symbol, day, minute, log_return)`` between bars exactly one minute apart with positive closes."""

    def build_return_columns(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = F.lag("minute").over(window) == F.col("minute") - 1
        return {
            "log_return": F.when(
                is_consecutive, F.ln(F.col("close") / F.lag("close").over(window))
            )
        }

    returns = with_cross_day_windows(
        bars.filter(F.col("close") > 0), build_return_columns, before=1
    )
    return returns.filter(F.col("log_return").isNotNull()).select(
        "symbol", "day", "minute", "log_return"
    )


def compute_index_betas(
    bars: DataFrame,
    index_symbol: str = INDEX_SYMBOL,
    min_pairs: int = MIN_COMMON_MINUTES,
) -> DataFrame:
    """Compute each non-index symbol's beta and correlation to the index, over minutes where both have a return."""
    is_index = F.col("symbol") == index_symbol
    index_returns = compute_minute_returns(bars.filter(is_index)).select(
        "minute", F.col("log_return").alias("index_return")
    )
    paired_returns = compute_minute_returns(bars.filter(~is_index)).join(
        index_returns, "minute"
    )

    def variance(column_name: str) -> Column:
        return F.when(F.min(column_name) < F.max(column_name), F.var_pop(column_name))

    covariance = F.covar_pop("log_return", "index_return")
    return (
        paired_returns.groupBy("symbol")
        .agg(
            F.count("*").alias("pairs"),
            F.try_divide(covariance, variance("index_return")).alias("beta"),
            F.try_divide(
                covariance, F.sqrt(variance("log_return") * variance("index_return"))
            ).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
