"""Approximate trade statistics using mergeable sketches, whose size does not grow with a group's row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.clock import (
    DAY,
    HOUR,
    event_time,
    parse_instant,
    period_start,
    utc_date,
)
from tapemill.operators.trades import is_trade_with_valid_time

# The relative rank error of a percentile is about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000

# HyperLogLog with 2**15 registers has a standard error of 0.6 percent.
DISTINCT_PRECISION = 15


def estimate_ingest_lag(records: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from event time to ingest time in milliseconds, per source and hour."""
    lags = records.filter(is_trade_with_valid_time()).select(
        F.coalesce("source", F.lit("unknown")).alias("source"),
        period_start(event_time("event_ts"), HOUR).alias("event_hour"),
        (F.unix_millis(parse_instant(F.col("ingest_ts"))) - F.col("event_ts")).alias(
            "lag"
        ),
    )
    return (
        lags.groupBy("source", "event_hour")
        .agg(
            F.count("lag").alias("records"),
            *_percentiles("lag", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max("lag").alias("max_lag_ms"),
        )
        .filter(F.col("records") > 0)
    )


def estimate_trade_sizes(trades: DataFrame) -> DataFrame:
    """Estimate size percentiles and median price per symbol and day, for trades with positive price and volume."""
    return (
        trades.filter((F.col("price") > 0) & (F.col("volume") > 0))
        .groupBy("symbol", utc_date(event_time("event_ts")).alias("bucket_date"))
        .agg(
            F.count("*").alias("trade_count"),
            *_percentiles("volume", volume_p50=0.5, volume_p90=0.9, volume_p99=0.99),
            F.max("volume").alias("max_volume"),
            *_percentiles("price", price_p50=0.5),
        )
    )


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct keys and symbols per hour, per day and overall.

    The records are scanned once to build hourly sketches, which are merged for the daily and overall counts.
    """
    hourly_sketches = (
        records.filter(is_trade_with_valid_time())
        .groupBy(period_start(event_time("event_ts"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("records"),
            _build_hll_sketch("key").alias("keys"),
            _build_hll_sketch("symbol").alias("symbols"),
        )
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": period_start("hour", DAY),
        "all": F.timestamp_seconds(F.lit(0)),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("distinct_symbols"),
        )
    )


def _percentiles(column_name: str, **quantiles: float) -> list[Column]:
    values = F.percentile_approx(
        column_name, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [values[i].alias(alias) for i, alias in enumerate(quantiles)]


def _build_hll_sketch(column_name: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)),
        DISTINCT_PRECISION,
    )
