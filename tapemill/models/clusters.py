"""Cluster symbols by trading behaviour so that similar symbols can share settings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.market import has_positive_range, parkinson_volatility
from tapemill.sources.scratch import materialize

FEATURES = ("activity", "trade_size", "volatility")

_K_MEANS_ATTEMPTS = 20


def symbol_traits(bars: DataFrame) -> DataFrame:
    """Compute per-symbol features: log trades per bar, log volume per trade and mean Parkinson volatility."""
    return (
        bars.filter(
            (F.col("trade_count") > 0) & (F.col("volume") > 0) & has_positive_range()
        )
        .groupBy("symbol")
        .agg(
            F.ln(F.avg("trade_count")).alias("activity"),
            F.ln(F.sum("volume") / F.sum("trade_count")).alias("trade_size"),
            F.avg(parkinson_volatility()).alias("volatility"),
        )
    )


def cluster_symbols(bars: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return symbol features with a ``cluster`` from k-means on their standardised values. No cluster is empty.

    If there are at most ``num_clusters`` distinct points, each point gets its own cluster.
    """
    features = materialize(symbol_traits(bars), "symbol-traits")
    points = features.withColumn("point", _standardise_features(features))
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return points.select(
            *features.columns, (position - 1).cast("int").alias("cluster")
        )
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    for attempt in range(_K_MEANS_ATTEMPTS):
        # With many duplicate points, initialisation may find too few centres, so each retry increases initSteps.
        kmeans = KMeans(
            k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=100, tol=1e-3
        )
        model = kmeans.setPredictionCol("cluster").fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(vectors).select(*features.columns, "cluster")
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty from every start"
    )


def _standardise_features(features: DataFrame) -> Column:
    """Return an array of feature z-scores, using 0 for any feature with zero variance."""
    stats = features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats)
        ]
    )
