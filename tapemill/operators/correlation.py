"""Exact all-pairs correlation of symbol returns, computed as a distributed block matrix product.

Self-joining returns on the minute would produce a row per symbol pair per minute. Instead, symbols
are hashed into blocks, and each task multiplies two blocks into a tile of the correlation matrix. A tile
emits only a few rows per symbol: its top peers, or its root in a spanning forest. If tiles are too
large or too few, they are hash-partitioned by day and the partial sums are merged afterwards, so no
task's input grows with the number of symbols or days.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.operators import correlation_tiles
from tapemill.operators.components import find_component_roots
from tapemill.operators.correlation_tiles import Tile
from tapemill.operators.returns import MIN_COMMON_MINUTES, compute_minute_returns
from tapemill.operators.skew import prepare_for_aqe_skew_join
from tapemill.sources.scratch import materialize

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(correlation_tiles)

_TILE_KEYS = ["left_block", "right_block"]
_PARTIAL_SUMS_SCHEMA = "left array<string>, right array<string>, sums binary, left_block int, right_block int"


@dataclass(frozen=True)
class Tiling:
    """Task sizing configuration. Larger blocks shuffle less data but need more memory."""

    symbols_per_block: int = 512
    bars_per_task: int = 8_000_000

    def blocks_and_parts(self, bars: DataFrame) -> tuple[int, int]:
        """Return the number of symbol blocks and the number of partitions per tile."""
        stats = (
            bars.groupBy("symbol")
            .count()
            .agg(F.count("*"), F.sum("count"), F.max("count"))
        )
        num_symbols, total_bars, max_bars_per_symbol = (
            value or 1 for value in stats.first()
        )
        num_blocks = math.ceil(num_symbols / self.symbols_per_block)
        bars_per_tile = min(
            total_bars, 2 * total_bars / num_blocks + max_bars_per_symbol
        )
        cores_per_tile = bars.sparkSession.sparkContext.defaultParallelism / math.comb(
            num_blocks + 1, 2
        )
        return num_blocks, math.ceil(
            max(bars_per_tile / self.bars_per_task, cores_per_tile)
        )


def find_top_peers(
    bars: DataFrame,
    count: int = 5,
    min_minutes: int = MIN_COMMON_MINUTES,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each symbol's top ``count`` peers, ranked by correlation rounded to nine decimals, then by name."""
    candidates = _map_tiles(
        bars,
        tiling,
        lambda tile: tile.best_peers(count, min_minutes),
        "symbol string, peer string, common_minutes long, correlation double, merit double",
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("merit"), "peer")
    )
    ranked = candidates.select(
        "symbol", rank.alias("place"), "peer", "common_minutes", "correlation"
    )
    return ranked.where(F.col("place") <= count)


def find_correlated_groups(
    bars: DataFrame,
    threshold: float = 0.6,
    min_minutes: int = MIN_COMMON_MINUTES,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find connected components of symbols linked by correlation >= ``threshold``, labelled by smallest symbol."""
    forests = _map_tiles(
        bars,
        tiling,
        lambda tile: tile.linked_symbols(threshold, min_minutes),
        "symbol string, root string, links long",
    )
    forests = materialize(forests, "correlation-links")
    edges = (
        forests.where(F.col("symbol") != F.col("root"))
        .select("symbol", "root")
        .toDF("node", "parent")
    )
    symbol_attributes = (
        bars.select("symbol")
        .distinct()
        .unionByName(forests.select("symbol", "links"), allowMissingColumns=True)
        .unionByName(
            find_component_roots(edges).toDF("symbol", "root"), allowMissingColumns=True
        )
    )
    members = symbol_attributes.groupBy("symbol").agg(
        F.coalesce(F.min("root"), "symbol").alias("group_symbol"),
        F.coalesce(F.sum("links"), F.lit(0)).alias("links"),
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(prepare_for_aqe_skew_join(group_sizes), "group_symbol").select(
        "symbol", "group_symbol", "group_size", "links"
    )


def _map_tiles(
    bars: DataFrame,
    tiling: Tiling,
    tile_func: Callable[[Tile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to every tile on or above the diagonal of the correlation matrix."""

    def build_tile(key: tuple, pdf: pd.DataFrame) -> Tile:
        return Tile.of_days(pdf[pdf["block"] == key[0]], pdf[pdf["block"] == key[1]])

    def process_full_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return tile_func(build_tile(key, pdf))

    def compute_partial_sums(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            build_tile(key, pdf).as_part().assign(left_block=key[0], right_block=key[1])
        )

    def merge_and_process_tile(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        yield tile_func(Tile.of_parts(batches))

    num_blocks, num_partitions = tiling.blocks_and_parts(bars)
    tile_inputs = (
        _collect_returns_by_day(bars)
        .withColumn(
            "block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks)).cast("int")
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "left_block": F.least("block", "partner"),
                "right_block": F.greatest("block", "partner"),
            }
        )
    )
    if num_partitions == 1:
        return tile_inputs.groupBy(*_TILE_KEYS).applyInPandas(process_full_tile, schema)
    partitioned = tile_inputs.withColumn(
        "part", F.pmod(F.xxhash64("day"), F.lit(num_partitions))
    )
    partial_sums = partitioned.groupBy(*_TILE_KEYS, "part").applyInPandas(
        compute_partial_sums, _PARTIAL_SUMS_SCHEMA
    )
    return partial_sums.groupBy(*_TILE_KEYS).applyInPandas(
        merge_and_process_tile, schema
    )


def _collect_returns_by_day(bars: DataFrame) -> DataFrame:
    """Collect minutes and returns into parallel arrays of at most 1,440 entries per symbol and day."""
    point = F.struct("minute", "log_return")
    returns_by_day = (
        compute_minute_returns(bars)
        .groupBy("symbol", "day")
        .agg(F.collect_list(point).alias("points"))
    )
    return returns_by_day.select(
        "symbol",
        "day",
        F.col("points.minute").alias("minutes"),
        F.col("points.log_return").alias("returns"),
    )
