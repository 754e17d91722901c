"""Read and write token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

The output directory contains ``part-N.arrows`` files and a Parquet ``manifest`` table, which is written last
and has one row per file. Documents are packed in ``doc_id`` order and can span sequence boundaries.
Only the last sequence of each file is padded. The file schema is:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets in it.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill.llm.batches import split_batches_by_size, sanitize_text
from tapemill.llm.task_files import (
    memory_map_file,
    create_output_dir,
    open_input_file,
    writing,
)
from tapemill.llm.token_ids import (
    ID_TYPE,
    DocumentEncoder,
    ids_to_binary_array,
    create_shared_encoder,
)
from tapemill.sources.files import Location

SEQUENCE_LENGTH = 2_048
TEXT_BYTES_PER_FILE = 64 * 1024 * 1024

_MIN_TEXT_BYTES_PER_TASK = 1024 * 1024
_FILE_STATS_SCHEMA = (
    "part long, file string, n_documents long, n_sequences long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Tokenise all rows into a new directory, appending ``end_id`` to each, and return the manifest.

    An empty text produces only ``end_id``. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text hash. Files average at most ``text_bytes_per_file`` of input text. A retried task
    rewrites the same file.
    """
    spark = docs.sparkSession
    encoder = create_shared_encoder(spark, tokenizer_file, end_id)
    output_dir = create_output_dir(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _iter_sequence_batches(
            split_batches_by_size(batches), encoder.get(), sequence_length
        )
        if (first := next(sequences, None)) is not None:
            yield _write_file(
                output_dir,
                TaskContext.get().partitionId(),
                first.schema,
                chain([first], sequences),
            )

    file_stats = _partition_for_output(docs, text_bytes_per_file).mapInArrow(
        write_partition, _FILE_STATS_SCHEMA
    )
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    file_stats.withColumn(
        "first_token", cumulative_tokens - F.col("n_tokens")
    ).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its counts and ``first_token``, the global offset of its first token."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, first_token long").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document, where ``start`` is its global token offset."""
    input_dir = Location(spark, path).uri()
    manifest = read_manifest(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input_file(f"{input_dir}/{entry['file']}") as stream:
                yield from _iter_document_batches(
                    pa.ipc.open_stream(stream), entry["first_token"]
                )

    files = manifest.repartitionById(
        max(1, manifest.count()), F.col("part").cast("int")
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class MappedSequences:
    """Random access to the sequences in a mounted file via memory mapping. Opening reads only batch headers."""

    def __init__(self, file: str):
        self._table = pa.ipc.open_stream(memory_map_file(file)).read_all()

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        return (
            self._table["input_ids"][index].values,
            self._table["attention_mask"][index].values,
        )


def _partition_for_output(docs: DataFrame, text_bytes_per_file: int) -> DataFrame:
    """Range-partition and sort ``doc_id, text`` into one partition per file, adding files to use idle cores."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_files = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        1 + total_bytes // _MIN_TEXT_BYTES_PER_TASK,
    )
    num_files = max(min_files, math.ceil(total_bytes / text_bytes_per_file))
    sanitized = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    # Extra partition keys reduce skew by spreading a hot id, or even identical rows, across files.
    keyed = sanitized.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(num_files, "doc_id", "text_hash", "origin")
    return partitioned.sortWithinPartitions("doc_id", "text_hash", "text").select(
        "doc_id", "text"
    )


def _iter_sequence_batches(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, seq_len: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into batches of fixed-length sequences, carrying leftover tokens into the next batch."""
    ids = np.empty(0, np.uint16 if encoder.largest_id < 1 << 16 else np.uint32)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in batches:
        new_ids, offsets = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        doc_ends = np.append(doc_ends, len(ids) + offsets[1:])
        ids = np.append(ids, new_ids.astype(ids.dtype))
        if num_packed := len(ids) - len(ids) % seq_len:
            num_docs = np.searchsorted(doc_ends, num_packed, side="right")
            yield _build_sequence_batch(
                ids[:num_packed], doc_ids[:num_docs], doc_ends[:num_docs], seq_len
            )
            ids = ids[num_packed:]
            doc_ids = doc_ids[num_docs:]
            doc_ends = doc_ends[num_docs:] - num_packed
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, seq_len)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, seq_len), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, ((doc_ends - 1) % seq_len + 1).astype(np.int32)
            ),
        }
    )


def _write_file(
    output_dir: str, part: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write one Arrow stream file and return its manifest row."""
    stats = {
        "part": part,
        "file": f"part-{part:06d}.arrows",
        "n_documents": 0,
        "n_sequences": 0,
        "n_tokens": 0,
    }
    with writing(f"{output_dir}/{stats['file']}") as stream, pa.ipc.new_stream(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            stats["n_documents"] += len(batch["doc_ids"].flatten())
            stats["n_sequences"] += len(batch)
            stats["n_tokens"] += batch["attention_mask"].flatten().true_count
    return pa.RecordBatch.from_pylist([stats])


def _iter_document_batches(
    batches: Iterable[pa.RecordBatch], first_token: int
) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, ID_TYPE)
    for batch in batches:
        sequence_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.append(
            0, len(ids) + sequence_starts + batch["doc_ends"].flatten().to_numpy()
        )
        ids = np.append(
            ids, batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_to_binary_array(ids, offsets),
            }
        )
        ids = ids[offsets[-1] :]
        first_token = first_token + offsets[-1]
