"""Shared runtime for streaming jobs: settings and helpers for starting checkpointed queries."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.session import SMALL_BATCH_SETTINGS, is_local, overridden
from tapemill.sources.files import Location
from tapemill.sources.scratch import read_scratch, workspace, write_and_count
from tapemill.sources.topics import Feed

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"
_POLL_SECONDS = 1

# Up to this row count, processing a batch in a single task is faster than shuffling it across several.
_SMALL_BATCH_ROWS = 20_000

# RocksDB keeps large state off-heap and uploads only a changelog per batch. Used by default on a cluster.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    Attributes:
        checkpoint_root: Durable, shared directory for offsets and state. A job restarted with the
            same directory resumes where it stopped.
        start: Starting position when there is no checkpoint, ``earliest`` or ``latest``.
        trigger: Micro-batch trigger interval. ``None`` processes all available data and then stops.
        max_rows: Maximum messages per micro-batch, or ``None`` for no limit. File sources are rate-limited
            only if published in event-time order, since a limit would otherwise make most rows late.
        lateness_seconds: Watermark delay: how far a trade may lag the latest trade of previous micro-batches.
        state_partitions: Number of state store partitions, fixed when the query first starts. Defaults
            to the session's shuffle partitions, capped at one per core in local mode.
        max_lead_seconds: If set, a trade whose event time exceeds its arrival time by more than this is
            invalid, so that clock skew cannot advance the watermark and make all other trades late.
    """

    checkpoint_root: str
    start: str = "latest"
    trigger: str | None = "5 seconds"
    max_rows: int | None = 5_000
    lateness_seconds: int = 30
    state_partitions: int | None = None
    max_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )
        if self.max_rows is not None and self.max_rows < 1:
            raise ValueError("max_rows must be positive, or None for no cap")
        if min(self.lateness_seconds, self.max_lead_seconds or 0) < 0:
            raise ValueError(
                "lateness_seconds and max_lead_seconds must not be negative"
            )

    @classmethod
    def backlog(cls, checkpoint_root: str) -> "StreamSettings":
        """Return settings that process the whole backlog in one micro-batch and then stop.

        The watermark does not advance within a batch, so backlog rows cannot make each other late.
        """
        return cls(checkpoint_root, start="earliest", trigger=None, max_rows=None)

    @classmethod
    def on_arrival(cls, checkpoint_root: str) -> "StreamSettings":
        """Return settings for a long-running query that processes data as it arrives, with no rate limit."""
        return cls(
            checkpoint_root, start="earliest", trigger="0 seconds", max_rows=None
        )

    def checkpoint(self, spark: SparkSession, name: str) -> Location:
        return Location(spark, self.checkpoint_root) / name


class EmitMode(Enum):
    """Which rows a query emits to its sink."""

    NEW_ROWS = auto()
    CHANGED_WINDOWS = auto()
    FINAL_WINDOWS = auto()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``id`` and ``segment`` are stable across retries, and ``segment`` is globally unique."""

    rows: DataFrame
    id: int
    segment: str


def start_query(
    name: str,
    feed: Feed,
    settings: StreamSettings,
    sink: Callable[[Batch], object] | str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    mode: EmitMode = EmitMode.NEW_ROWS,
) -> StreamingQuery:
    """Start or resume a streaming query that applies ``transform`` to ``feed``.

    ``sink`` is either a callback invoked for each micro-batch or a Parquet directory to append to.
    """
    spark = feed.spark
    checkpoint = settings.checkpoint(spark, name)

    def start_stream(source_df: DataFrame, trigger: str | None) -> StreamingQuery:
        writer = (
            (transform(source_df) if transform else source_df)
            .writeStream.queryName(f"{name} at {settings.checkpoint_root}")
            .outputMode("update" if mode is EmitMode.CHANGED_WINDOWS else "append")
            .option("checkpointLocation", checkpoint.path)
        )
        writer = (
            writer.trigger(processingTime=trigger)
            if trigger
            else writer.trigger(availableNow=True)
        )
        if isinstance(sink, str):
            writer = writer.format("parquet").option("path", sink)
        else:
            writer = writer.foreachBatch(
                _make_batch_handler(spark, sink, has_state=transform is not None)
            )
        with overridden(spark, _build_query_conf(spark, settings, checkpoint, mode)):
            return writer.start()

    if (
        settings.start == "latest"
        and not checkpoint.exists()
        and (skip_df := feed.skipping_stream()) is not None
    ):
        await_all_queries(start_stream(skip_df, None))
    return start_stream(
        feed.read_stream(settings.start, settings.max_rows), settings.trigger
    )


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[None]:
    """Stop the queries when the block exits, even if it raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


def get_default_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions to use when none is configured."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def _make_batch_handler(
    spark: SparkSession, sink: Callable[[Batch], object], has_state: bool
) -> Callable[[DataFrame, int], None]:
    def process_batch(df: DataFrame, batch_id: int) -> None:
        segment = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"
        if not has_state:
            sink(Batch(df, batch_id, segment))
            return
        # Materialize the batch once to a scratch table: each action on it would update the state again, and
        # a cached batch is not reused on both sides of a join. Large batches are read in the job's session
        # to get AQE, which stateful streams lack. Small batches stay in the query's cloned session.
        with Location(spark, workspace(spark, "batch")).temporary_folder() as temp_dir:
            row_count = write_and_count(df, temp_dir, F.lit(True))
            if row_count > _SMALL_BATCH_ROWS:
                sink(Batch(read_scratch(temp_dir, df.schema), batch_id, segment))
            elif row_count:
                with overridden(df.sparkSession, SMALL_BATCH_SETTINGS):
                    sink(
                        Batch(
                            read_scratch(temp_dir, df.schema, df.sparkSession).coalesce(
                                1
                            ),
                            batch_id,
                            segment,
                        )
                    )

    return process_batch


def _build_query_conf(
    spark: SparkSession, settings: StreamSettings, checkpoint: Location, mode: EmitMode
) -> dict[str, str]:
    """Build the Spark conf overrides that a query copies from the session at startup."""
    defaults = {} if is_local(spark) else dict(ROCKSDB_STATE_SETTINGS)
    if checkpoint.is_mounted():
        # Renames are atomic on a mounted file system, and the default manager spawns shell commands per file.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        # Hadoop already writes a checksum alongside every file on this file system.
        defaults["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
    return {
        **{
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
        "spark.sql.shuffle.partitions": str(
            settings.state_partitions or get_default_state_partitions(spark)
        ),
        # Filter late rows using the watermark from all previous batches. By default Spark excludes the most
        # recent batch, so lateness would depend on whether the stream had been idle in between.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        # Only finalized windows can be emitted without new input.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            mode is EmitMode.FINAL_WINDOWS
        ).lower(),
    }
