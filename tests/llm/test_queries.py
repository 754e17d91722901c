import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapemill.llm import queries, queries_sql
from tapemill.llm.__main__ import main
from tapemill.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
)
from tests.llm.test_language_id import FOREIGN_TEXTS
from tests.llm.test_packing import assert_best_fit
from tests.llm.test_simhash import plain_fingerprint, compute_reference_groups

EXPECTED_SCHEMAS = {
    queries.word_piece_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.piece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,"
    "spanned_bytes:bigint",
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.near_copies: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,perplexity:double",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.token_file_round_trip: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids:binary,"
    "sequence_id:bigint,offset:bigint",
}


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, data_dir, tmp_path, query
):
    for name in ("documents", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = query(spark, str(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES, "documents"),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS, "embeddings"),
    ],
    ids=["copies", "vectors"],
)
def test_queries_match_reference_sql(spark, large_data_dir, query, statement, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_data_dir}/{table}.parquet").create_view(table)
    actual = query(spark, large_data_dir).toArrow()
    assert_same_rows(
        pa.table(actual.columns, actual.column_names),
        connection.sql(statement).to_arrow_table(),
    )


def test_cli_writes_all_result_rows(spark, data_dir, tmp_path):
    main(["page_texts", "--data", data_dir, "--output", str(tmp_path / "out")], spark)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_parquet_rows(data_dir, "pages")
    )


def test_each_pipeline_stage_removes_expected_documents(spark, data_dir):
    sample_rows = sorted(
        read_parquet_rows(data_dir)[:120], key=lambda row: -row["n_chars"]
    )[:100]
    groups = compute_reference_groups(
        range(len(sample_rows)), [plain_fingerprint(row["text"]) for row in sample_rows]
    )
    unique_rows = [
        sample_rows[index] for index, _, group_id in groups if index == group_id
    ]
    # Inject texts that fail the language filter, an exact duplicate and a near duplicate.
    injected_texts = {
        2000: FOREIGN_TEXTS[0],
        2001: None,
        2002: "12 34",
        -1: unique_rows[1]["text"],
        2003: unique_rows[0]["text"] + " a",
    }
    docs = documents(
        spark,
        [row["text"] for row in unique_rows] + list(injected_texts.values()),
        [row["doc_id"] for row in unique_rows] + list(injected_texts),
        lang=[row["lang"] for row in unique_rows] + [None] * len(injected_texts),
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    removed_ids = []
    for name, stage in filter_stages:
        filtered_docs = materialize(stage(spark, docs, data_dir), name)
        assert filtered_docs.dtypes == docs.dtypes and to_row_counts(
            filtered_docs
        ) <= to_row_counts(docs)
        removed_ids.append(
            {row[0] for row in to_row_counts(docs) - to_row_counts(filtered_docs)}
        )
        docs = filtered_docs
    assert removed_ids == [{2000, 2001, 2002}, {-1}, {2003}]
    packed = pack_stage(spark, docs, data_dir)
    assert set(to_row_counts(packed, "doc_id")) == set(to_row_counts(docs, "doc_id"))
    assert_best_fit(packed, queries.SEQUENCE_CAPACITY)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    texts, ids = make_edge_case_rows()
    documents(spark, texts, ids, lang=[None] * len(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert to_row_counts(first_pieces, "doc_id") == {
        (doc_id,): 1 for doc_id in set(ids) - {0, 1, 2, 3, 5}
    }
