import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapemill.llm import queries
from tapemill.llm.language_id import (
    drop_rejected,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
)

# Synthetic texts that match none of the languages in the corpus.
FOREIGN_TEXTS = [
    "Это совсем другой язык, которого нет в корпусе. " * 5,
    "これは学習していない言語の文章です。" * 5,
    "Tämä on suomenkielinen teksti, jota malli ei ole koskaan nähnyt, ja se on kaukana kaikista kielistä.",
    "To jest tekst w języku polskim, którego model nigdy nie widział i który powinien zostać odrzucony.",
    "zzxq kkjw vvzx qqwk xxzj " * 20,
]


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return queries.read_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def profiles(corpus):
    return fit_language_profiles(corpus, sample_per_language=80)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    lang_by_id = {row["doc_id"]: row["lang"] for row in read_parquet_rows(data_dir)}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows if row.held_out]) < 0.01


def test_each_language_has_multiple_unit_norm_centroids(profiles):
    assert profiles.languages == ["de", "en", "es", "fr"]
    assert np.bincount(profiles.owners).min() > 1
    assert np.linalg.norm(profiles.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_profiles_do_not_depend_on_ids_or_partitions(corpus, profiles):
    refitted = fit_language_profiles(
        corpus.select("text", "lang").repartition(5), sample_per_language=80
    )
    assert np.array_equal(refitted.centroids, profiles.centroids)
    assert np.array_equal(refitted.thresholds, profiles.thresholds)


def test_unseen_languages_are_rejected_but_still_get_a_prediction(spark, profiles):
    rows = identify_languages(documents(spark, FOREIGN_TEXTS), profiles).collect()
    assert all(row.rejected and row.lang_pred in profiles.languages for row in rows)


def test_prediction_uses_full_text(spark, corpus, profiles):
    english, german = (
        " ".join(row.text for row in corpus.filter(F.col("lang") == lang).take(40))
        for lang in ("en", "de")
    )
    assert (
        identify_languages(documents(spark, [english[:3_000] + german]), profiles)
        .first()
        .lang_pred
        == "de"
    )


def test_identifies_language_written_in_two_scripts(spark):
    latin = [f"dobar dan prijatelju {n}" for n in range(9)]
    cyrillic = [f"добар дан пријатељу {n}" for n in range(9)]
    docs = documents(
        spark, [*latin, *cyrillic, "good day my friend"], lang=["sr"] * 18 + ["en"]
    )
    rows = identify_languages(
        docs.filter("lang = 'sr'"), fit_language_profiles(docs)
    ).collect()
    assert all(row.lang_pred == "sr" and row.score > 0.99 for row in rows)


def test_edge_case_rows_are_undetermined_only_without_letters(spark):
    texts, ids = make_edge_case_rows()
    docs = documents(
        spark, texts, ids, lang=[("en", None, "xx")[n % 3] for n in range(len(texts))]
    )
    fitted_profiles = fit_language_profiles(docs)
    rows = identify_languages(docs, fitted_profiles).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert {
        (row.doc_id, row.score, row.rejected)
        for row in rows
        if row.lang_pred not in ("en", "xx")
    } == {(doc_id, 0, True) for doc_id in range(4)}
    accepted_docs = drop_rejected(docs, fitted_profiles)
    assert accepted_docs.dtypes == docs.dtypes and to_row_counts(
        accepted_docs
    ) <= to_row_counts(docs)
    assert to_row_counts(accepted_docs, "doc_id") == Counter(
        (row.doc_id,) for row in rows if not row.rejected
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["same words", "same words"], lang=["zz", "aa"])
    assert to_row_counts(
        identify_languages(docs, fit_language_profiles(docs)), "lang_pred"
    ) == {("aa",): 2}


def test_text_with_letters_is_accepted_when_no_labels_are_usable(spark):
    docs = documents(spark, ["some words", "123"], lang=[None, "en"])
    assert set(
        to_row_counts(identify_languages(docs, fit_language_profiles(docs)))
    ) == {(0, "und", 0, False), (1, "und", 0, True)}


def test_fit_raises_on_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_profiles(
            documents(spark, ["a"] * 300, lang=list(map(str, range(300))))
        )
