import math
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tapemill.llm import queries
from tapemill.llm.hash_tables import (
    PARTIAL_SUMS_SCHEMA,
    HashTable,
    MappedTable,
    compute_partial_sums,
    write_table,
)
from tapemill.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_model,
    score_texts,
    train_model,
)
from tapemill.sources.files import Location
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    plan_of,
    generate_random_texts,
    read_parquet_rows,
)

START, END = object(), object()


def tokens_of(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return (START, *re.findall(r"[^\x20\x09-\x0D]+", lowered), END)


class ReferenceKneserNeyModel:
    """Reference implementation of modified Kneser-Ney smoothing, using dictionaries keyed by n-gram tuples."""

    def __init__(self, texts, order):
        self.order, self.raw = order, Counter()
        for tokens in map(tokens_of, texts):
            for end in range(2, len(tokens) + 1):
                self.raw.update(
                    tokens[start:end] for start in range(max(0, end - order), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.adjusted = {
            g: c if len(g) == order or g[0] is START else continuation_counts[g]
            for g, c in self.raw.items()
        }
        self.words = Counter(
            {ngram[0]: count for ngram, count in self.raw.items() if len(ngram) == 1}
        )
        self.size = self.words.total()
        self.discounts = {n: self._discounts(n) for n in range(1, order + 1)}
        self.totals = defaultdict(int)
        self.spared = defaultdict(float)
        for ngram, count in self.adjusted.items():
            self.totals[ngram[:-1]] += count
            self.spared[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    def _discounts(self, order):
        n = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == order
        )
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return (0, *discounts)
        return (0, *FALLBACK_DISCOUNTS)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.adjusted.get(ngram, 0)
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.spared[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def row(self, text):
        tokens = tokens_of(text)
        counts = [self.words[token] for token in tokens[1:]]
        base_score = sum(
            math.log10((count + 0.1) / (self.size + 0.1 * (len(self.words) + 1)))
            for count in counts
        )
        ngrams = (
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        )
        return (
            len(counts),
            np.count_nonzero(counts),
            base_score,
            sum(math.log10(self.probability(g)) for g in ngrams),
        )


def assert_scores(scored, reference_model, texts, ids):
    rows = scored.collect()
    text_by_id = dict(zip(ids, texts))
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(
            reference_model.row(text_by_id[row.doc_id]), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize(("order", "fan_out_bits"), [(1, 1), (2, 2), (3, 8), (5, 8)])
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, fan_out_bits
):
    monkeypatch.setattr("tapemill.llm.hash_tables.FAN_OUT_BITS", fan_out_bits)
    edge_case_texts, ids = make_edge_case_rows()
    training = generate_random_texts(300, vocabulary=400) + edge_case_texts[::2]
    model = train_model(
        documents(spark, training), str(tmp_path), order, text_bytes_per_shard=100_000
    )
    texts = edge_case_texts + generate_random_texts(30, seed=2, vocabulary=500)
    ids = ids + list(range(100, 130))
    assert len(model.levels[0].table.shards) == 8
    assert_scores(
        score_texts(documents(spark, texts, ids), model),
        ReferenceKneserNeyModel(training, order),
        texts,
        ids,
    )


@pytest.mark.parametrize(
    "context", [(START,), (START, "w0"), ("w1", "w0"), ("new", "w0"), ("new", "new")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference_model = ReferenceKneserNeyModel(
        generate_random_texts(300, vocabulary=400), 3
    )
    assert reference_model.discounts[3][1:] != FALLBACK_DISCOUNTS
    assert sum(
        reference_model.probability((*context, word))
        for word in [*reference_model.words, "unknown"]
    ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], [None], ["a b", "a b"]])
def test_handles_empty_or_minimal_training_data(spark, tmp_path, training):
    texts = ["a b", "b a c", None]
    model = train_model(documents(spark, training), str(tmp_path))
    assert_scores(
        score_texts(documents(spark, texts), model),
        ReferenceKneserNeyModel(training, 3),
        texts,
        range(3),
    )


def test_saved_model_can_be_loaded_but_not_overwritten(spark, tmp_path):
    docs = documents(spark, generate_random_texts(50))
    path = str(tmp_path / "a model")
    assert train_model(docs, path) == load_model(spark, path)
    with pytest.raises(FileExistsError):
        train_model(docs, path)


@pytest.mark.skipif(
    not Path("/proc/self/maps").exists(),
    reason="counts the process's mappings as Linux lists them",
)
def test_lookup_works_when_shard_count_exceeds_mmap_limit(spark, tmp_path):
    keys = np.random.default_rng(1).integers(0, 1 << 64, 500, np.uint64)
    sums = np.arange(1_000).reshape(-1, 2)
    table = HashTable("sums", shard_bits=3, width=2)
    (tmp_path / table.name).mkdir()
    partial_sums = spark.createDataFrame(
        pa.table(compute_partial_sums(table, keys, sums)), PARTIAL_SUMS_SCHEMA
    )
    table, _ = write_table(partial_sums, table, str(tmp_path), lambda sums: [len(sums)])
    mapped_table = MappedTable(table, str(tmp_path), max_mapped=3)
    assert all(np.array_equal(mapped_table.look_up(keys), sums) for _ in range(2))
    assert (
        len(table.shards) == 8
        and Path("/proc/self/maps").read_text().count(str(tmp_path)) == 3
    )


def test_model_in_remote_storage_is_copied_to_executors(spark, tmp_path, monkeypatch):
    docs = documents(spark, generate_random_texts(50))
    model = train_model(docs, str(tmp_path), order=2)
    local_scores = to_row_counts(score_texts(docs, model))
    monkeypatch.setattr(Location, "is_mounted", lambda self: False)
    assert to_row_counts(score_texts(docs, model)) == local_scores


def test_corpus_is_scored_with_model_fit_on_training_split(spark, data_dir):
    rows = read_parquet_rows(data_dir)
    held_out_ids = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
    }
    reference_model = ReferenceKneserNeyModel(
        [row["text"] for row in rows if row["doc_id"] not in held_out_ids], 3
    )
    scored = queries.language_model_scores(spark, data_dir)
    assert "Exchange" not in plan_of(scored)
    assert_scores(
        scored,
        reference_model,
        [row["text"] for row in rows],
        [row["doc_id"] for row in rows],
    )
    assert (
        scored.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
    assert set(to_row_counts(scored.filter("held_out"), "doc_id", "train_tokens")) == {
        (i, reference_model.size) for i in held_out_ids
    }
