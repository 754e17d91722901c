"""Trade audits: unreliable deduplication keys, off-market prices, condition codes and timestamp truncation bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions.clock import MINUTE, event_time, period_start, utc_date
from tapemill.functions.market import relative_change
from tapemill.operators.bars import activity, open_close_prices, price_range, with_vwap
from tapemill.operators.signals import DEFAULT_THRESHOLD, meets_threshold
from tapemill.operators.skew import Salt
from tapemill.operators.timeline import with_forward_fill
from tapemill.operators.trades import TRADE_IDENTITY_COLUMNS, distinct_trades, is_usable
from tapemill.sources.scratch import materialize


def audit_dedup_keys(records: DataFrame) -> DataFrame:
    """Count, per symbol, where deduplicating by incoming key would merge distinct trades or miss duplicates.

    A key has a collision if and only if its minimum and maximum trades differ. This check supports
    map-side partial aggregation, no matter how many records have the key.
    """
    valid_records = records.filter(is_usable())
    trade_identity = F.struct(*TRADE_IDENTITY_COLUMNS)
    key_stats = valid_records.groupBy("key").agg(
        (F.min(trade_identity) != F.max(trade_identity)).alias("shared"),
        F.count("*").alias("uses"),
    )
    # Keep the null key among the colliding keys so that it is salted too; it matches nothing in the join.
    colliding_keys = materialize(key_stats.filter("shared"), "shared-keys")
    trade_key_counts = valid_records.groupBy(*TRADE_IDENTITY_COLUMNS, "key").count()
    joined = Salt.of_loads(colliding_keys, ["key"], "uses").join(
        trade_key_counts, colliding_keys, by=TRADE_IDENTITY_COLUMNS, how="left"
    )
    trades = joined.groupBy(*TRADE_IDENTITY_COLUMNS).agg(
        F.sum("count").alias("records"),
        F.sum(F.when(F.col("key").isNull(), F.col("count")).otherwise(0)).alias(
            "null_key_records"
        ),
        (F.count("key") > 1).alias("is_split"),
        F.bool_or("shared").alias("collides"),
    )
    return trades.groupBy("symbol").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("distinct_trades"),
        F.sum("null_key_records").alias("null_key_records"),
        F.count_if("is_split").alias("split_trades"),
        F.count_if("collides").alias("colliding_trades"),
    )


def find_off_market_trades(records: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return trades that deviate by more than ``tolerance`` from the VWAP of their symbol's last completed minute.

    A minute's high and low show whether it contains an outlier, so trades are joined only to those
    few minutes.
    """
    trades = distinct_trades(records).select("*", _trade_minute())
    totals = trades.groupBy("symbol", "window_start").agg(*price_range(), *activity())
    minute_prices = materialize(with_vwap(totals).drop("volume"), "minute-prices")
    reference = F.struct(
        F.col("window_start").alias("reference_start"),
        F.col("vwap").alias("reference_vwap"),
    )

    def deviation(price_column: str) -> Column:
        return relative_change(F.col("yardstick.reference_vwap"), F.col(price_column))

    def is_off_market(price_column: str) -> Column:
        return F.abs(deviation(price_column)) > tolerance

    prices_with_reference = with_forward_fill(
        minute_prices,
        "yardstick",
        F.when(F.col("vwap") > 0, reference),
        include_own=False,
    )
    outlier_minutes = materialize(
        prices_with_reference.filter(is_off_market("high") | is_off_market("low")),
        "suspect-minutes",
    )
    salt = Salt.of_loads(outlier_minutes, ["symbol", "window_start"], "trade_count")
    outlier_trades = salt.join(
        trades, outlier_minutes, by=TRADE_IDENTITY_COLUMNS
    ).filter(is_off_market("price"))
    return outlier_trades.select(
        *TRADE_IDENTITY_COLUMNS, "yardstick.*", deviation("price").alias("deviation")
    )


def compute_precision_bias(
    trades: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count, per symbol and day, the minute bars and signals that differ between second and millisecond precision."""
    open_close_aggs = [
        price.alias(f"{grain}_{field}")
        for grain, precision in (("coarse", "second"), ("fine", "millisecond"))
        for field, price in zip(("open", "close"), open_close_prices(precision))
    ]
    minute_prices = trades.groupBy("symbol", _trade_minute()).agg(*open_close_aggs)
    has_coarse_signal, has_fine_signal = (
        meets_threshold(
            relative_change(F.col(f"{grain}_open"), F.col(f"{grain}_close")), threshold
        )
        for grain in ("coarse", "fine")
    )
    return minute_prices.groupBy(
        "symbol", utc_date("window_start").alias("bucket_date")
    ).agg(
        F.count("*").alias("bars"),
        F.count_if(F.col("coarse_open") != F.col("fine_open")).alias("open_differs"),
        F.count_if(F.col("coarse_close") != F.col("fine_close")).alias("close_differs"),
        F.count_if(has_coarse_signal & has_fine_signal).alias("fires_both"),
        F.count_if(has_coarse_signal & ~has_fine_signal).alias("fires_coarse_only"),
        F.count_if(has_fine_signal & ~has_coarse_signal).alias("fires_fine_only"),
    )


def compute_condition_mix(records: DataFrame) -> DataFrame:
    """Compute trade count and volume share per day and condition code, using codes from all duplicates of a trade.

    Bars include trades regardless of condition and ingestion drops the codes by default; this measures the impact.
    """
    total_sentinel = F.array(F.lit(None).cast("string"))
    codes = F.concat(total_sentinel, F.coalesce("conditions", F.array()))
    trade_conditions = (
        records.filter(is_usable())
        .select(*TRADE_IDENTITY_COLUMNS, F.explode(codes).alias("condition"))
        .distinct()
    )
    daily_stats = trade_conditions.groupBy(
        utc_date(event_time("event_ts")).alias("bucket_date"), "condition"
    ).agg(F.count("*").alias("trade_count"), F.sum("volume").alias("volume"))
    daily_stats = materialize(daily_stats, "condition-days")
    totals = daily_stats.filter(F.col("condition").isNull()).select(
        "bucket_date", F.col("volume").alias("day_volume")
    )
    volume_share = F.when(
        F.col("day_volume") > 0, F.col("volume") / F.col("day_volume")
    ).alias("volume_share")
    return (
        daily_stats.dropna(subset="condition")
        .join(totals, "bucket_date")
        .select(*daily_stats.columns, volume_share)
    )


def _trade_minute() -> Column:
    return period_start(event_time("event_ts"), MINUTE).alias("window_start")
