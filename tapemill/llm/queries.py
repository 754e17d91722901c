"""Predefined corpus queries that run each operator with production settings on a full table in ``data_dir``.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm.exact_dedup import mark_copies
from tapemill.llm.html_text import extract_text
from tapemill.llm.language_id import fit_language_profiles, identify_languages
from tapemill.llm.language_model import score_texts, train_model
from tapemill.llm.packing import chunk_documents, pack_pieces
from tapemill.llm.sentence_pieces import encode_pieces
from tapemill.llm.simhash import find_near_duplicate_groups
from tapemill.llm.token_counts import count_tokens, read_vocabulary
from tapemill.llm.token_files import read_token_files, write_token_files
from tapemill.llm.top_k import quantize, top_k
from tapemill.session import configure
from tapemill.sources.scratch import workspace

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_CAPACITY = 1_024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and greedily matched word pieces per document, for budgeting a training mix."""
    vocabulary = read_vocabulary(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, hashes of its IDs and decoded text, and byte span length."""
    docs = read_table(spark, data_dir, "documents")
    span_length = F.try_element_at("ends", F.lit(-1)) - F.try_element_at(
        "starts", F.lit(1)
    )
    return encode_pieces(
        docs, tokenizer_file(PIECE_MODEL, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(span_length, F.lit(0)).cast("long").alias("spanned_bytes"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID to keep and the size of each document's exact-duplicate group."""
    return mark_copies(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity with a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = train_model(docs.filter(~held_out), workspace(spark, "language-model"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, searching the full table."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Arrow token files and read back each document's location, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = workspace(spark, "token-files")
    write_token_files(docs, path, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID)
    return _with_checksum(read_token_files(spark, path))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, splitting long ones, and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    pieces = chunk_documents(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), END_ID, SEQUENCE_CAPACITY
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_CAPACITY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


QUERIES = (
    page_texts,
    document_languages,
    exact_copies,
    near_copies,
    language_model_scores,
    nearest_vectors,
    word_piece_counts,
    piece_round_trip,
    token_file_round_trip,
    packed_pieces,
)


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null IDs get no fold, so they are excluded from training and ``held_out`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
