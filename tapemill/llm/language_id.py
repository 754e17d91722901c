"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams, with all non-letters
treated as word boundaries. Spherical k-means fits a few centroids per language to cover its scripts and
styles. The predicted language is that of the centroid with the highest cosine similarity.

Short texts are far from every centroid, so the rejection threshold depends on length: a text is
rejected if its similarity is far below the median for labelled texts of that language and length.
Document frequencies and these thresholds come from all labelled rows; only k-means uses a sample.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    split_batches_by_size,
    sanitize_text,
)

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4

# Every task holds the profiles in memory, so their size must be bounded.
MAX_LANGUAGES = 256

# A text is rejected below this fraction of the median similarity for its language and length. Atypical texts in a
# known language score above it, and unrelated languages well below. Closely related languages need a higher value.
REJECT_BELOW = 0.25

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_K_MEANS_ITERATIONS = 10

# A text's length bucket is the bit length of its letter count.
_NUM_LENGTH_BUCKETS = 33


@dataclass(frozen=True)
class LanguageProfiles:
    """``centroids`` has a column per centroid, ``owners`` their language ids; ``thresholds`` is by language and length bucket."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    thresholds: np.ndarray

    def nearest(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's nearest language id (-1 for none), cosine similarity and length bucket."""
        language_ids = np.full(len(texts), -1)
        length_buckets = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for row, text in enumerate(texts):
            features, counts, num_letters = _extract_ngram_features(text.as_py())
            length_buckets[row] = num_letters.bit_length()
            if num_letters and self.languages:
                similarities = _compute_tfidf(
                    features, counts, self.idf
                ) @ self.centroids.take(features, axis=0)
                language_ids[row], scores[row] = self.owners[
                    similarities.argmax()
                ], min(1, similarities.max())
        return [language_ids, scores, length_buckets]

    def judge(self, texts: pa.StringArray) -> list:
        """Return each text's predicted language, cosine similarity and rejection flag."""
        language_ids, scores, length_buckets = self.nearest(texts)
        rejected = length_buckets == 0
        has_prediction = language_ids >= 0
        rejected[has_prediction] = (
            scores[has_prediction]
            < self.thresholds[
                language_ids[has_prediction], length_buckets[has_prediction]
            ]
        )
        labels = [*self.languages, UNDETERMINED]
        return [
            pa.array(
                [labels[language_id] for language_id in language_ids], pa.string()
            ),
            scores,
            rejected,
        ]


def fit_language_profiles(
    docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    reject_below: float = REJECT_BELOW,
) -> LanguageProfiles:
    """Fit language profiles on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Centroids are fitted to at most ``sample_per_language`` distinct texts per language, sampled by
    hash. The profiles take half a megabyte per centroid, regardless of the row count. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_docs = docs.select(F.col("lang").cast("string"), sanitize_text())
    labelled_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled_docs)
    centroid_languages, centroids = _fit_centroids(
        _sample_by_language(labelled_docs, sample_per_language),
        idf,
        centroids_per_language,
    )
    languages = sorted(set(centroid_languages))
    language_ids = np.array(
        [languages.index(language) for language in centroid_languages], np.int64
    )
    profiles = LanguageProfiles(
        languages,
        idf,
        centroids,
        language_ids,
        np.zeros((len(languages), _NUM_LENGTH_BUCKETS)),
    )
    return replace(
        profiles,
        thresholds=reject_below * _compute_median_cosines(labelled_docs, profiles),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score, rejected`` for every row, including duplicates and null ids.

    ``score`` is the cosine similarity to the nearest centroid, from 0 to 1, with ties broken alphabetically by
    language. A rejected text still reports its nearest language. A text with no letters is ``und``, scores 0
    and is rejected. With empty profiles, every text is ``und`` and only those with no letters are rejected.
    """
    return map_text_batches(
        docs.select("doc_id", "text"),
        profiles.judge,
        "lang_pred string, score double, rejected boolean",
    )


def drop_rejected(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects. Preserves all columns and does not shuffle."""

    @F.arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        return pa.array(profiles.judge(texts)[-1])

    return docs.filter(~is_rejected(sanitize_text()))


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the text's distinct feature indices, their counts, and its number of letters."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view(np.uint32), np.uint32(ord(" ")))
    code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[offset:])
            * _HASH_MULTIPLIER
        )
    hashes[0] = hashes[0][code_points != ord(" ")]
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), counts, int(np.count_nonzero(is_letter))


def _compute_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    return _l2_normalize((1 + np.log(counts, dtype=np.float32)) * idf.take(features))


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def _compute_idf(labelled_docs: DataFrame) -> np.ndarray:
    """Compute IDF from per-partition document frequencies. The slot after the last feature counts all documents."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_FEATURES + 1, np.int64)
        for batch in split_batches_by_size(batches):
            doc_counts[-1] += len(batch)
            for text in batch["text"].to_pylist():
                doc_counts[_extract_ngram_features(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(_FEATURES + 1)
    doc_frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))).astype(
        np.float32
    )


def _sample_by_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language. Nearly all others are dropped before the shuffle."""
    hashed_docs = labelled_docs.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    sampling_rates = hashed_docs.groupBy("lang").agg(
        ((1.25 * sample_size + 20) / F.approx_count_distinct("draw")).alias("chance")
    )
    sampling_rates = sampling_rates.limit(MAX_LANGUAGES + 1).toArrow()
    if len(sampling_rates) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    hashed_docs = hashed_docs.join(
        F.broadcast(labelled_docs.sparkSession.createDataFrame(sampling_rates)), "lang"
    )
    candidates = hashed_docs.filter(F.col("draw") <= F.col("chance")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= sample_size)
        .select("lang", "rank", "text")
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, centroids_per_language: int
) -> tuple[list[str], np.ndarray]:
    """Run k-means per language. Return each centroid's language, in order, and a matrix with a column per centroid."""

    def cluster_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = {}
        for batch in split_batches_by_size(batches):
            language = batch["lang"][0].as_py()
            for rank, text in zip(batch["rank"].to_pylist(), batch["text"].to_pylist()):
                features, counts, _ = _extract_ngram_features(text)
                vectors[rank] = features, _compute_tfidf(features, counts, idf)
        language_centroids = _spherical_k_means(
            [vectors[rank] for rank in sorted(vectors)], centroids_per_language
        )
        yield pa.record_batch(
            {
                "lang": [language] * len(language_centroids),
                "centroid": [row.tobytes() for row in language_centroids],
            }
        )

    rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(cluster_language, "lang string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, _FEATURES)
    return [row.lang for row in rows], np.ascontiguousarray(centroids.T)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit up to ``k`` unit centroids to sparse unit vectors, starting from a round-robin cluster assignment."""
    features, weights = map(np.concatenate, zip(*vectors))
    offsets = lengths_to_offsets([len(indices) for indices, _ in vectors])
    assignments = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        membership = np.repeat(assignments, np.diff(offsets))
        centroids = [
            _l2_normalize(np.bincount(features, weights * (membership == c), _FEATURES))
            for c in np.unique(assignments)
        ]
        assignments = np.argmax(
            [np.add.reduceat(c[features] * weights, offsets[:-1]) for c in centroids],
            axis=0,
        )
    return np.array(centroids, np.float32)


def _compute_median_cosines(
    labelled_docs: DataFrame, profiles: LanguageProfiles
) -> np.ndarray:
    """Compute the median cosine similarity by language and length bucket.

    Empty buckets are forward-filled from the next shorter one. Below the shortest non-empty bucket,
    similarity is assumed to scale with the square root of the length.
    """
    predictions = map_text_batches(
        labelled_docs.select("text"),
        profiles.nearest,
        "number long, cosine double, size long",
    )
    # Rounding bounds the number of distinct values that the exact median has to keep.
    medians = (
        predictions.filter("number >= 0")
        .groupBy("number", "size")
        .agg(F.median(F.round("cosine", 3)))
    )
    median_matrix = np.zeros_like(profiles.thresholds)
    for language_id, length_bucket, median in sorted(medians.collect()):
        if not median_matrix[language_id].any():
            median_matrix[language_id, :length_bucket] = median * np.sqrt(
                2.0 ** np.arange(-length_bucket, 0)
            )
        median_matrix[language_id, length_bucket:] = median
    return median_matrix
