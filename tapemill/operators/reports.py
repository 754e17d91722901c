"""Market reports over stored minute bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.clock import minute_of_day
from tapemill.functions.market import relative_change


def build_leaderboards(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top ``gainers``, ``losers`` and most ``active`` symbols, breaking ties by symbol.

    Spark limits each task to its local ``top_n`` rows per leaderboard before the shuffle.
    """
    day_open = F.min_by("open", "window_start")
    day_close = F.max_by("close", "window_start")
    daily_stats = (
        bars.filter((F.col("open") > 0) & (F.col("close") > 0))
        .groupBy("bucket_date", "symbol")
        .agg(
            relative_change(day_open, day_close).alias("pct_change"),
            F.coalesce(F.sum("trade_count"), F.lit(0)).alias("trade_count"),
        )
    )
    change = F.col("pct_change")
    boards = F.array(
        F.when(change > 0, "gainers").when(change < 0, "losers"), F.lit("active")
    )
    entries = daily_stats.withColumn("board", F.explode(boards)).filter(
        F.col("board").isNotNull()
    )
    score = F.when(
        F.col("board") == "active", F.col("trade_count").cast("double")
    ).otherwise(F.abs(change))
    rank_window = Window.partitionBy("bucket_date", "board").orderBy(
        score.desc(), "symbol"
    )
    return entries.select(
        "bucket_date",
        "board",
        F.row_number().over(rank_window).alias("place"),
        "symbol",
        "pct_change",
        "trade_count",
    ).filter(F.col("place") <= top_n)


def compute_volume_profile(bars: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Compute each symbol's intraday volume profile, the baseline for VWAP execution.

    Bars are summed per day first, so the exact median is computed over one value per traded day.
    """
    daily_volumes = (
        bars.filter(F.col("volume") > 0)
        .groupBy(
            "symbol",
            minute_of_day("window_start", slot_minutes).alias("slot_minute"),
            "bucket_date",
        )
        .agg(F.sum("volume").alias("day_volume"))
    )
    slot_stats = daily_volumes.groupBy("symbol", "slot_minute").agg(
        F.count("*").alias("traded_days"),
        F.sum("day_volume").alias("volume"),
        F.median("day_volume").alias("median_volume"),
    )
    return slot_stats.withColumn(
        "volume_share",
        F.col("volume") / F.sum("volume").over(Window.partitionBy("symbol")),
    )
