"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 1024 * 1024

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object, such as a tokenizer, that is lazily built once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        # A worker caches a broadcast value until it runs a task that does not use it.
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]


def sanitize_text(column: str = "text") -> Column:
    """Return the column aliased as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.StringArray], Sequence],
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of texts, replacing ``text`` with the columns declared in ``output_ddl``."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, batch_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch["text"])], names=schema.names
            )

    return df.select(*passthrough_schema.names, sanitize_text()).mapInArrow(
        process_batches, schema
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` column exceeds ``batch_bytes`` by less than the size of one text."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // batch_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, along with their offsets."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
