"""Per-symbol anomaly detection on trade price, size and timing.

Baselines use medians and percentile ranges, which, unlike means, are robust to the outliers being
detected. All of them are computed from mergeable sketches.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapemill.functions.clock import MINUTE, event_time, period_start
from tapemill.operators.skew import Salt
from tapemill.operators.timeline import with_cross_day_windows
from tapemill.operators.trades import TRADE_IDENTITY_COLUMNS
from tapemill.sources.scratch import materialize

# Minimum spread per feature, so that a one-tick move is not flagged for a low-variance symbol.
MIN_SPREADS = {"price": 0.001, "size": 0.25, "pace": 0.25, "pause": 0.25}

# Cap on the absolute z-score of any feature, and the score given to an invalid price or size.
MAX_Z_SCORE = 1_000.0

_NEARBY_MINUTES = 2
_SESSION_BREAK_MINUTES = 60
_SKETCH_ACCURACY = 1_000

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.5631


def score_trades(trades: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Score deduplicated trades using robust z-scores of four features against each symbol's history.

    ``price_z`` scores the log-price deviation from nearby minutes, ``size_z`` the log volume, ``pace_z``
    the log trade count in the same minute, and ``pause_z`` the log time gap before a minute's first
    trade. ``score`` is the largest absolute z-score, ``cause`` names the feature that produced it,
    and ``unusual`` flags scores at or above ``threshold``.
    """
    features = materialize(_with_trade_features(trades), "trade-traits")
    deciles = [
        F.percentile_approx(f"{name}_trait", [0.1, 0.5, 0.9], _SKETCH_ACCURACY).alias(
            f"{name}_normal"
        )
        for name in MIN_SPREADS
    ]
    profiles = materialize(
        features.groupBy("symbol").agg(F.count("*").alias("trades"), *deciles),
        "symbol-profiles",
    )
    joined = Salt.of_loads(profiles, ["symbol"], "trades").join(
        features, profiles, by=TRADE_IDENTITY_COLUMNS
    )
    z_scores = {name: _z_score(name) for name in MIN_SPREADS}
    z_scores["price"] = F.when(F.col("price") <= 0, -MAX_Z_SCORE).otherwise(
        z_scores["price"]
    )
    z_scores["size"] = F.when(F.col("volume") < 0, -MAX_Z_SCORE).otherwise(
        z_scores["size"]
    )
    scored = joined.select(
        *TRADE_IDENTITY_COLUMNS, *[z.alias(f"{name}_z") for name, z in z_scores.items()]
    )
    scored = scored.withColumn(
        "score", F.greatest(*[F.abs(f"{name}_z") for name in z_scores])
    )
    cause = F.coalesce(
        *[F.when(F.abs(f"{name}_z") == F.col("score"), name) for name in z_scores]
    )
    return scored.withColumns({"cause": cause, "unusual": F.col("score") >= threshold})


def _with_trade_features(trades: DataFrame) -> DataFrame:
    """Compute the four features for each trade. A feature that cannot be computed is null."""
    windowed = trades.withColumn(
        "window_start", period_start(event_time("event_ts"), MINUTE)
    )
    minute_stats = windowed.groupBy("symbol", "window_start").agg(
        F.percentile_approx(F.ln("price"), 0.5, _SKETCH_ACCURACY).alias("log_price"),
        F.count("*").alias("trades"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    context = with_cross_day_windows(
        minute_stats,
        _context_features,
        before=_SESSION_BREAK_MINUTES,
        after=_NEARBY_MINUTES,
    )
    context = materialize(context, "minute-context")
    salt = Salt.of_loads(context, ["symbol", "window_start"], "trades")
    return salt.join(windowed, context, by=TRADE_IDENTITY_COLUMNS).select(
        *TRADE_IDENTITY_COLUMNS,
        (F.ln("price") - F.col("going_price")).alias("price_trait"),
        F.when(F.col("volume") >= 0, F.log1p("volume")).alias("size_trait"),
        F.ln("trades").alias("pace_trait"),
        F.when(F.col("event_ts") == F.col("first_ts"), F.log1p("pause_seconds")).alias(
            "pause_trait"
        ),
    )


def _context_features(window: WindowSpec) -> dict[str, Column]:
    """Return the centred rolling median log price and the time gap before each minute within its session."""
    prices = F.sort_array(
        F.collect_list("log_price").over(
            window.rangeBetween(-_NEARBY_MINUTES, _NEARBY_MINUTES)
        )
    )
    same_session = (
        F.col("minute") - F.lag("minute").over(window) <= _SESSION_BREAK_MINUTES
    )
    return {
        "going_price": F.get(prices, ((F.size(prices) - 1) / 2).cast("int")),
        "pause_seconds": F.when(
            same_session, (F.col("first_ts") - F.lag("last_ts").over(window)) / 1_000
        ),
    }


def _z_score(feature: str) -> Column:
    p10, median, p90 = (F.col(f"{feature}_normal")[i] for i in range(3))
    spread = F.greatest(
        (p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(MIN_SPREADS[feature])
    )
    z = F.coalesce((F.col(f"{feature}_trait") - median) / spread, F.lit(0.0))
    return F.least(F.greatest(z, F.lit(-MAX_Z_SCORE)), F.lit(MAX_Z_SCORE))
