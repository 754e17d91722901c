"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Each stage takes ``(spark, docs_df, sf_dir)`` and processes the full output of the previous stage. All but the
last are filters that return ``documents`` rows unchanged, including extra columns. The first stage drops null
and empty texts, and the second drops duplicate rows. A row is never dropped just because its id is null or
shared with another text. Null languages and sources are allowed, and empty input produces empty output.
"""

import sys
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tapemill.llm.exact_dedup import drop_copies
from tapemill.llm.language_id import drop_rejected, fit_language_profiles
from tapemill.llm.packing import chunk_documents, pack_pieces
from tapemill.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_CAPACITY,
    read_table,
    tokenizer_file,
)
from tapemill.llm.simhash import drop_near_duplicates
from tapemill.session import build_session
from tapemill.sources.scratch import staged


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus."""
    return drop_rejected(docs_df, fit_language_profiles(docs_df))


def remove_exact_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_copies(docs_df)


def remove_near_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs_df, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a training sequence."""
    chunks_df = chunk_documents(
        docs_df, tokenizer_file(BYTE_TOKENIZER), END_ID, SEQUENCE_CAPACITY
    )
    return pack_pieces(chunks_df, SEQUENCE_CAPACITY)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each filter's output is staged in shared storage and deleted once the next stage has written its own
    table. Packing materializes its chunks eagerly, so its result stays valid after the staged documents are deleted.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = STAGES
    with ExitStack() as staging_stack:
        for name, stage in filter_stages:
            with staging_stack.pop_all():
                docs_df = staging_stack.enter_context(
                    staged(stage(spark, docs_df, sf_dir), name)
                )
        return pack_stage(spark, docs_df, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
