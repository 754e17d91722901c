"""Mitigate join skew by spreading hot keys across tasks.

Spark detects skew by compressed size, which underestimates hot keys because their rows compress well,
and it ignores the processing cost of each row. Joins on potentially hot keys are therefore salted here.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 5_000

# Salt at most this many keys; any key beyond the limit holds no more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 4_096


@dataclass(frozen=True)
class Salt:
    """Salt bucket counts (``lanes``) for hot join keys, indexed by key hash. Other keys have a single bucket.

    Salting affects only partitioning, never the join result, so stale or approximate counts are safe.
    """

    keys: tuple[str, ...]
    lanes: dict[int, int]

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    ) -> "Salt":
        """Find the hot keys by counting rows."""
        return cls.of_loads(df.groupBy(*keys).count(), keys, "count", rows_per_lane)

    @classmethod
    def of_loads(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        count_column: str,
        rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    ) -> "Salt":
        """Find the hot keys from precomputed counts: one row per key, with its row count in ``count_column``."""
        hot_keys = key_counts.filter(F.col(count_column) > rows_per_lane).select(
            F.xxhash64(*keys), count_column
        )
        top_keys = hot_keys.orderBy(F.desc(count_column)).take(MAX_HOT_KEYS)
        return cls(
            tuple(keys),
            {
                key_hash: min(MAX_SALT_BUCKETS, math.ceil(count / rows_per_lane))
                for key_hash, count in top_keys
            },
        )

    def scatter(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add the salt column ``lane`` to the large side, hashing the ``by`` columns so retries are deterministic."""
        return (
            self._with_lanes(df)
            .withColumn("lane", F.pmod(F.xxhash64(*by), "lanes"))
            .drop("lanes")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt bucket (``lane``) of its key."""
        salt_bucket = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        return self._with_lanes(lookup).withColumn("lane", salt_bucket).drop("lanes")

    def join(
        self, df: DataFrame, lookup: DataFrame, by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left join on the keys, salting hot keys with a hash of the ``by`` columns."""
        if not self.lanes:
            return df.join(lookup, list(self.keys), how)
        return (
            self.scatter(df, by)
            .join(self.replicate(lookup), [*self.keys, "lane"], how)
            .drop("lane")
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        """Add each key's salt bucket count as ``lanes``, broadcasting at most ``MAX_HOT_KEYS`` rows."""
        if not self.lanes:
            return df.withColumn("lanes", F.lit(1).cast("long"))
        table = pa.table(
            {"hot_key": list(self.lanes), "lanes": list(self.lanes.values())}
        )
        hot_keys = F.broadcast(df.sparkSession.createDataFrame(table))
        return (
            df.join(hot_keys, F.xxhash64(*self.keys) == F.col("hot_key"), "left")
            .drop("hot_key")
            .fillna({"lanes": 1})
        )


def prepare_for_aqe_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for an AQE skew join, for cases where counting keys first is not worth the cost.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate on
    the join key does not. The rebalance hint adds that shuffle.
    """
    return lookup.hint("rebalance")
