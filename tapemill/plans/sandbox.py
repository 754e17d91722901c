"""An isolated environment for one plan run, with its own store, topics and checkpoints."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill.functions.clock import HOUR, MINUTES_PER_DAY, period_index
from tapemill.operators.skew import prepare_for_aqe_skew_join
from tapemill.session import run_concurrently
from tapemill.sources.datasets import read_dataset
from tapemill.sources.parquet_table import ROWS_PER_FILE
from tapemill.sources.scratch import workspace
from tapemill.sources.store import Store
from tapemill.sources.tables import TableSpec
from tapemill.sources.topics import FolderTopic


def by_date(rows: DataFrame) -> DataFrame:
    """Rebalance rows by date so that each date partition is written as few, appropriately sized files."""
    return rows.hint("rebalance", "bucket_date")


def by_write_hour(rows: DataFrame) -> DataFrame:
    """Repartition rows to mimic streaming output: each file in a date partition covers a single write hour."""
    hourly = rows.withColumn("hour", period_index("written_at", HOUR))
    task_ranges = hourly.groupBy("bucket_date", "hour").agg(
        F.ceil(F.count("*") / ROWS_PER_FILE).alias("tasks")
    )
    task_ranges = task_ranges.withColumn(
        "last_task",
        F.sum("tasks").over(Window.partitionBy("bucket_date").orderBy("hour")),
    )
    num_partitions = task_ranges.agg(F.max("last_task")).first()[0] or 1
    partition_id = (
        F.col("last_task")
        - F.pmod(F.xxhash64(*rows.columns), "tasks")
        + F.unix_date("bucket_date")
    )
    return hourly.join(
        prepare_for_aqe_skew_join(task_ranges), ["bucket_date", "hour"]
    ).repartitionById(num_partitions, partition_id.cast("int"))


class Sandbox:
    """New directories in shared scratch space. They are retained after the run because its result reads from them."""

    def __init__(self, spark: SparkSession, run_name: str):
        self.spark = spark
        self.root = workspace(spark, run_name)
        self.store = Store(spark, self.path("store"))
        self.checkpoints = self.path("checkpoints")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(f"topic-{name}"))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the Parquet output that a job wrote to ``path(name)``."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def load_store(
        self,
        data_dir: str,
        *specs: TableSpec,
        deal: Callable[[DataFrame], DataFrame] = by_date,
    ) -> Store:
        """Create the tables and load the stored rows from ``data_dir``, preserving their write timestamps.

        ``deal`` repartitions the rows before they are written. Only batch jobs write to this copy,
        so its slices can span a full day.
        """
        store = replace(
            self.store, slice_minutes={spec.name: MINUTES_PER_DAY for spec in specs}
        )

        def load_table(spec: TableSpec) -> None:
            store.table(spec).load(deal(read_stored_rows(self.spark, data_dir, spec)))

        run_concurrently(self.spark, *[partial(load_table, spec) for spec in specs])
        return store


def read_stored_rows(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the dataset of rows that previous runs wrote to a table."""
    return read_dataset(spark, data_dir, f"stored_{spec.name}")
