"""Streaming sources and message topics, backed by Kafka or by directories of Parquet files.

Both topic types accept ``(key, value)`` rows with optional ``headers`` and return rows with the
:data:`tapemill.schemas.MESSAGE` schema, so every job runs on either backend.
"""

import logging
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill import schemas
from tapemill.sources.files import Location

log = logging.getLogger(__name__)

# Micro-batches read whole files, so this is the lowest rate limit a time-ordered FolderTopic can enforce.
ROWS_PER_FILE = 5_000

_TIME_ORDERED = "_time-ordered-files-of-"
_UNORDERED = "_unordered"

# Kafka producer settings: acks from all in-sync replicas, idempotent retries, batching and compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "25",
    "kafka.compression.type": "zstd",
}


class Feed(Protocol):
    """Interface for a streaming source."""

    spark: SparkSession

    def read_stream(self, start: str, max_rows: int | None) -> DataFrame:
        """Return a streaming DataFrame that begins at ``start``, with at most ``max_rows`` per micro-batch."""

    def skipping_stream(self) -> DataFrame | None:
        """Return a stream that skips all existing data, or ``None`` if the source supports ``latest`` natively."""


class Topic(Feed, Protocol):
    """A streaming source of keyed messages that jobs can also publish to."""

    def read(self, headers: bool = False) -> DataFrame:
        """Return all messages currently in the topic as a batch DataFrame."""

    def publish(
        self,
        messages: DataFrame,
        segment: str | None = None,
        time_ordered: bool = False,
    ) -> None:
        """Append messages, preserving order within each task. Retries must reuse the same ``segment`` name.

        Set ``time_ordered`` only if the messages are one step of :func:`tapemill.sources.ordering.steps_in_time`.
        """


@dataclass(frozen=True)
class FileFeed:
    """A streaming source over the Parquet files under a path. Micro-batches read whole files, oldest first.

    Setting ``rows_per_file`` declares that no file exceeds that row count and that files were written in
    event-time order. Rate limiting applies only in that case. With unordered files, the first ones read would
    advance the watermark and make most remaining rows late, so each trigger reads all available files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rows_per_file: int | None = None

    def read_stream(self, start: str, max_rows: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_rows and not self.rows_per_file:
            log.warning(
                "%s is not known to be in time order, so it is read without a rate cap",
                self.path,
            )
        elif max_rows:
            if max_rows < self.rows_per_file:
                raise ValueError(
                    f"{self.path} has files of {self.rows_per_file} messages, above the cap of {max_rows}"
                )
            reader = reader.option("maxFilesPerTrigger", max_rows // self.rows_per_file)
        return reader.parquet(self.path)

    def skipping_stream(self) -> DataFrame:
        """Return a stream that marks existing files as processed, using a metadata filter to avoid opening them."""
        return self.read_stream("earliest", None).filter(
            F.col("_metadata.file_size") < 0
        )


class FolderTopic:
    """A file-backed topic: a directory with one subdirectory (segment) per write.

    Each segment is staged under a hidden name and then renamed. Where renames are atomic, as on HDFS
    and POSIX file systems, writes are atomic and retries are idempotent. Within a segment, a message's
    partition is the ID of the Spark partition that wrote it and its offset is its row index there.

    Time-ordered messages are split into files of at most ``rows_per_file`` rows. Marker directories
    tell readers whether every segment is time-ordered.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.folder = Location(spark, path)
        self.folder.make_folder()
        self._files = FileFeed(spark, self.folder.path, schemas.MESSAGE)

    def read_stream(self, start: str, max_rows: int | None) -> DataFrame:
        markers = self.folder.names(hidden=True)
        row_limits = [
            int(name.removeprefix(_TIME_ORDERED))
            for name in markers
            if name.startswith(_TIME_ORDERED)
        ]
        max_rows_per_file = (
            None if _UNORDERED in markers else max(row_limits, default=None)
        )
        return replace(self._files, rows_per_file=max_rows_per_file).read_stream(
            start, max_rows
        )

    def skipping_stream(self) -> DataFrame:
        return self._files.skipping_stream()

    def read(self, headers: bool = False) -> DataFrame:
        schema = schemas.MESSAGE_WITH_HEADERS if headers else schemas.MESSAGE
        return self.spark.read.schema(schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def publish(
        self,
        messages: DataFrame,
        segment: str | None = None,
        time_ordered: bool = False,
    ) -> None:
        pid = F.spark_partition_id().cast("long")
        # monotonically_increasing_id has the partition ID in its upper bits and the row index in the lower 33.
        position = {
            "topic_partition": pid,
            "topic_offset": F.monotonically_increasing_id() - F.shiftleft(pid, 33),
        }
        records = _cast_to_binary(messages).withColumns(
            {**position, "appended_at": F.current_timestamp()}
        )
        self.append(records, segment, time_ordered)

    def append(
        self, records: DataFrame, segment: str | None = None, time_ordered: bool = False
    ) -> None:
        """Like :meth:`publish`, for messages that already have a partition, offset and arrival timestamp."""
        segment_dir = self.folder / (segment or _generate_segment_name())
        if segment_dir.exists():
            return
        staging_dir = self.folder / f"_pending-{uuid.uuid4().hex}"
        records.write.option(
            "maxRecordsPerFile", self.rows_per_file if time_ordered else 0
        ).parquet(staging_dir.path)
        (
            self.folder
            / (f"{_TIME_ORDERED}{self.rows_per_file}" if time_ordered else _UNORDERED)
        ).make_folder()
        staging_dir.move_to(segment_dir)

    def adopt(self, source_dir: Location) -> None:
        """Move a fully written message directory on the same file system into the topic as its next segment."""
        (self.folder / _UNORDERED).make_folder()
        source_dir.move_to(self.folder / _generate_segment_name())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options``, such as the ``kafka.sasl.*`` settings, are passed through to the connector. Delivery is
    at-least-once: a retried write produces duplicate messages, which the trade streams deduplicate.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def consumer_options(
        self, start: str, max_rows: int | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options. Expired offsets are skipped rather than failing the job."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
        }
        rate_limit = {} if max_rows is None else {"maxOffsetsPerTrigger": str(max_rows)}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            **rate_limit,
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def read_stream(self, start: str, max_rows: int | None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(
                format="kafka", **self.consumer_options(start, max_rows)
            )
        )

    def skipping_stream(self) -> None:
        return None

    def read(self, headers: bool = False) -> DataFrame:
        records = self.spark.read.load(
            format="kafka", includeHeaders=headers, **self.consumer_options("earliest")
        )
        return from_kafka(records)

    def publish(
        self,
        messages: DataFrame,
        segment: str | None = None,
        time_ordered: bool = False,
    ) -> None:
        _cast_to_binary(messages).write.save(
            format="kafka", mode="append", **self.producer_options()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's message schema."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        "key",
        "value",
        *{"headers"}.intersection(records.columns),
    )


def to_headers(*columns: str) -> Column:
    """Build a message ``headers`` column with the column names as keys and their values cast to strings."""
    pairs = [
        F.struct(F.lit(name).alias("key"), F.col(name).cast("string").alias("value"))
        for name in columns
    ]
    return F.array(*pairs).cast(schemas.HEADERS).alias("headers")


def header(name: str, data_type: str = "string") -> Column:
    """Return the named header's value cast to ``data_type``, or null if the header is missing."""
    return (
        F.try_element_at(F.map_from_entries("headers"), F.lit(name))
        .cast("string")
        .cast(data_type)
        .alias(name)
    )


def _cast_to_binary(messages: DataFrame) -> DataFrame:
    header_cols = {"headers"}.intersection(messages.columns)
    return messages.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), *header_cols
    )


def _generate_segment_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"
