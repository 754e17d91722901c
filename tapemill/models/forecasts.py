"""Next-minute forecasts of each symbol's volatility and alert probability.

To capture volatility clustering, both models use a bar's current value, its rolling means over several
trailing windows (following Corsi, 2009) and the symbol's historical mean. They train only on bars before
a split time and score the bars from that time onward, without look-ahead bias.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions.clock import DAY, period_index
from tapemill.functions.market import has_positive_range, parkinson_volatility
from tapemill.operators.signals import DEFAULT_THRESHOLD, meets_threshold
from tapemill.operators.timeline import with_cross_day_windows
from tapemill.session import cached
from tapemill.sources.scratch import materialize

TRAILING_MINUTES = (5, 20, 60)

_FEATURES = ("measure", *[f"mean_{minutes}" for minutes in TRAILING_MINUTES], "level")

# Just enough L2 regularisation to keep the fits stable, as the features are strongly correlated.
_LINEAR_RIDGE = 1e-6
_LOGISTIC_RIDGE = 1e-3


def forecast_volatility(bars: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the next bar's Parkinson volatility by linear regression, alongside the current and actual values."""
    train_df, test_df = _build_train_test_sets(
        bars.filter(has_positive_range()),
        parkinson_volatility(),
        split_time,
        lambda x: x,
    )
    with cached(train_df.select("features", "next_measure")) as training:
        if training.count():
            estimator = LinearRegression(
                labelCol="next_measure", solver="normal", regParam=_LINEAR_RIDGE
            )
            scored = estimator.fit(training).transform(test_df)
        else:
            scored = test_df.withColumn("prediction", F.col("measure"))
    return scored.select(
        "symbol",
        "window_start",
        F.col("measure").alias("current_vol"),
        F.col("next_measure").alias("actual_vol"),
        F.greatest("prediction", F.lit(0.0)).alias("predicted_vol"),
    )


def forecast_alerts(
    bars: DataFrame, split_time: datetime, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict the probability that the next bar moves by ``threshold``, via logistic regression on absolute returns."""
    pct_change = F.col("pct_change_1m")
    train_df, test_df = _build_train_test_sets(
        bars.filter(pct_change.isNotNull()),
        F.abs(pct_change),
        split_time,
        lambda x: F.ln(x / threshold + 0.1),
    )
    fires_next = meets_threshold(F.col("next_measure"), threshold)
    with cached(
        train_df.select("features", fires_next.cast("double").alias("label"))
    ) as training:
        positive_rate = training.agg(F.avg("label")).first()[0] or 0.0
        if 0 < positive_rate < 1:
            model = LogisticRegression(
                regParam=_LOGISTIC_RIDGE * positive_rate, maxIter=30, tol=1e-4
            ).fit(training)
            scored = model.transform(test_df).withColumn(
                "probability", vector_to_array(F.col("probability"))[1]
            )
        else:
            scored = test_df.withColumn("probability", F.lit(positive_rate))
    return scored.select(
        "symbol", "window_start", fires_next.alias("fires_next"), "probability"
    )


def _build_train_test_sets(
    bars: DataFrame,
    measure: Column,
    split_time: datetime,
    scale: Callable[[Column], Column],
) -> tuple[DataFrame, DataFrame]:
    """Build train and test sets with ``features``, keeping only bars followed by another one minute later.

    The sets are built separately so that no data after the split leaks into training labels or features.
    """
    measures = bars.select("symbol", "window_start", measure.alias("measure"))
    window_start = F.col("window_start")
    train_bars = measures.filter(window_start < split_time)
    test_bars = measures.filter(
        window_start >= split_time - timedelta(minutes=max(TRAILING_MINUTES))
    )
    symbol_means = materialize(
        _compute_symbol_means(measures, split_time), "symbol-levels"
    )

    def with_features(df: DataFrame) -> DataFrame:
        return (
            with_cross_day_windows(
                df,
                _window_features_and_target,
                before=max(TRAILING_MINUTES) - 1,
                after=1,
            )
            .filter(F.col("next_measure").isNotNull())
            .join(symbol_means, ["symbol", "day"])
            .withColumn("level", F.coalesce("level", f"mean_{max(TRAILING_MINUTES)}"))
            .withColumn(
                "features",
                array_to_vector(F.array(*[scale(F.col(name)) for name in _FEATURES])),
            )
        )

    return with_features(train_bars), with_features(test_bars).filter(
        window_start >= split_time
    )


def _compute_symbol_means(measures: DataFrame, split_time: datetime) -> DataFrame:
    """Compute each symbol's pre-split mean, repeated per day so that the join key can include day to reduce skew."""
    train_measure = F.when(F.col("window_start") < split_time, F.col("measure"))
    daily_totals = measures.groupBy(
        "symbol", period_index("window_start", DAY).alias("day")
    ).agg(F.sum(train_measure).alias("total"), F.count(train_measure).alias("bars"))
    symbol_window = Window.partitionBy("symbol")
    symbol_mean = F.try_divide(
        F.sum("total").over(symbol_window), F.sum("bars").over(symbol_window)
    )
    return daily_totals.select("symbol", "day", symbol_mean.alias("level"))


def _window_features_and_target(window: WindowSpec) -> dict[str, Column]:
    rolling_means = {
        f"mean_{minutes}": F.avg("measure").over(
            window.rangeBetween(1 - minutes, Window.currentRow)
        )
        for minutes in TRAILING_MINUTES
    }
    has_next_minute = F.lead("minute").over(window) == F.col("minute") + 1
    return {
        **rolling_means,
        "next_measure": F.when(has_next_minute, F.lead("measure").over(window)),
    }
