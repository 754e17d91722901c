"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill.session import is_local
from tapemill.sources.files import Location

_BYTES_PER_TASK = 512 * 1024


def workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors and survives executor loss."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage.

    Unlike a cached DataFrame, the result survives executor loss, and downstream queries can prune its
    columns and use its actual size to choose a join strategy.
    """
    spark = df.sparkSession
    path = workspace(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit."""
    spark = df.sparkSession
    with Location(spark, workspace(spark, prefix)).temporary_folder() as staging_dir:
        df.write.parquet(staging_dir.path, mode="append")
        yield read_scratch(staging_dir, df.schema)


@contextmanager
def staged_by(df: DataFrame, partition_column: str, prefix: str) -> Iterator[DataFrame]:
    """Like :func:`staged`, but partition by ``partition_column`` to enable partition pruning."""
    spark = df.sparkSession
    with Location(spark, workspace(spark, prefix)).temporary_folder() as staging_dir:
        df.write.parquet(staging_dir.path, mode="append", partitionBy=partition_column)
        yield spark.read.schema(df.schema).parquet(staging_dir.path)


def write_and_count(df: DataFrame, directory: Location, condition: Column) -> int:
    """Write ``df`` to an empty directory and count the rows matching ``condition`` in the same pass.

    Use only with a stream's private session. Once a session has observed a DataFrame, neither it nor
    the models fitted in it can be serialized.
    """
    observation = Observation()
    write_scratch(
        df.observe(observation, F.count_if(condition).alias("rows")), directory
    )
    return observation.get["rows"]


def write_scratch(df: DataFrame, directory: Location) -> None:
    """Write ``df`` to an empty directory, omitting the ``_SUCCESS`` marker that only external tools need."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(directory.path, mode="append")


def read_scratch(
    directory: Location, schema: StructType, reader: SparkSession | None = None
) -> DataFrame:
    """Read back scratch data, optionally in a different session given by ``reader``."""
    return coalesce_by_size(
        (reader or directory.spark).read.schema(schema).parquet(directory.path),
        directory.size(),
    )


def coalesce_by_size(table: DataFrame, size: int) -> DataFrame:
    """Coalesce ``table`` to a partition count based on its ``size`` in bytes, regardless of its file count."""
    return table.coalesce(max(1, size // _BYTES_PER_TASK))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapemill-"))
    return sc.getCheckpointDir()
