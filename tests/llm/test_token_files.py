import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapemill.llm import queries
from tapemill.llm.task_files import writing
from tapemill.llm.token_files import (
    MappedSequences,
    read_token_files,
    write_token_files,
)
from tapemill.session import overridden
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    generate_random_texts,
    read_parquet_rows,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


def build_reference_documents(tokenizer_file, texts, ids, end_id=2):
    rows = sorted(
        zip(ids, [text or "" for text in texts]),
        key=lambda row: (row[0] is not None, *row),
    )
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, start, len(tokens), tokens.tobytes())
        for (doc_id, _), start, tokens in zip(rows, starts, token_arrays)
    ]


@pytest.mark.parametrize(("length", "end_id"), [(1, 2), (8, 2), (2_048, 70_000)])
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_file, length, end_id
):
    texts, ids = make_edge_case_rows()
    docs = documents(spark, texts, ids)
    with overridden(spark, SMALL_ARROW_BATCH_CONF):
        manifest = write_token_files(
            docs,
            str(tmp_path),
            tokenizer_file,
            end_id,
            length,
            text_bytes_per_file=80_000,
        )
    assert manifest.count() > 1
    assert to_row_counts(read_token_files(spark, str(tmp_path))) == Counter(
        build_reference_documents(tokenizer_file, texts, ids, end_id)
    )


@pytest.mark.parametrize(
    "texts",
    [["one and the same row"] * 600, generate_random_texts(600)],
    ids=["one row", "one id"],
)
def test_skewed_id_is_spread_across_files(spark, tmp_path, tokenizer_file, texts):
    ids = [7] * len(texts)
    bytes_per_file = sum(map(len, texts)) // 6
    docs = documents(spark, texts, ids, partitions=12)
    manifest = write_token_files(
        docs, str(tmp_path), tokenizer_file, 2, text_bytes_per_file=bytes_per_file
    )
    assert max(entry.n_documents for entry in manifest.collect()) <= len(texts) / 3
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert Counter(row.ids for row in rows) == Counter(
        row[-1] for row in build_reference_documents(tokenizer_file, texts, ids)
    )


def test_memory_mapped_sequences_are_zero_copy(spark, tmp_path, tokenizer_file):
    texts = generate_random_texts(500)
    [entry] = write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_file, 2, 100
    ).collect()
    allocated_before = pa.total_allocated_bytes()
    sequences = MappedSequences(str(tmp_path / entry.file))
    rows = [sequences[index] for index in range(len(sequences))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (entry.n_documents, entry.n_sequences) == (500, len(rows))
    assert all(
        len(ids) == len(mask) == 100 and ids.type == pa.uint16() for ids, mask in rows
    )
    assert [mask.false_count for _, mask in rows] == [0] * (len(rows) - 1) + [
        -entry.n_tokens % 100
    ]
    unmasked = np.concatenate([ids.filter(mask) for ids, mask in rows]).astype("<u4")
    assert unmasked.tobytes() == b"".join(
        row[-1] for row in build_reference_documents(tokenizer_file, texts, range(500))
    )


def test_write_raises_on_non_empty_directory(spark, tmp_path, tokenizer_file):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path), tokenizer_file, 2)


def test_failed_task_attempt_does_not_corrupt_committed_file(tmp_path):
    with writing(str(tmp_path / "part")) as stream:
        stream.write(b"whole")
    with pytest.raises(OSError), writing(str(tmp_path / "part")) as stream:
        stream.write(b"wh")
        raise OSError("executor lost")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_corpus_round_trip(spark, data_dir, tokenizer_file):
    rows = read_parquet_rows(data_dir)
    expected = build_reference_documents(
        tokenizer_file, [row["text"] for row in rows], [row["doc_id"] for row in rows]
    )
    assert to_row_counts(queries.token_file_round_trip(spark, data_dir)) == Counter(
        (*r[:3], zlib.crc32(r[3])) for r in expected
    )
