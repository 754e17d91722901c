from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tapemill.llm import queries
from tapemill.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpora import (
    to_row_counts,
    documents,
    make_edge_case_rows,
    plan_of,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library_counts(vocabulary):
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**9))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def compute_counts(text):
        encoding = tokenizer.encode(text or "")
        return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)

    return compute_counts


def count_greedy_word_pieces(word, vocabulary):
    start = n_pieces = 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        start, n_pieces = max(match_ends), n_pieces + 1
    return n_pieces


def test_failure_transition_can_emit_multiple_pieces():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word) for word in ("abcdz", "abcdx", "abcdy", "abcd", "b", "")
    ] == [4, 1, 3, 0, 0, 0]


@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True)),
    st.lists(st.text("ab", min_size=1), max_size=20),
)
def test_automaton_counts_match_greedy_reference(pieces, words):
    automaton = LongestMatchAutomaton(sorted(pieces))
    assert [automaton.count(word) for word in words] == [
        count_greedy_word_pieces(word, pieces) for word in words
    ]


def test_very_long_word_takes_linear_time():
    assert (
        LongestMatchAutomaton(["a", "##a", "##" + "a" * 999 + "b"]).count("a" * 300_000)
        == 300_000
    )


def test_unknown_word_counts_as_one_token(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n,\n")
    counts = count_tokens(
        documents(spark, ["unaffable, unclear"]),
        read_vocabulary(str(tmp_path / "vocab.txt")),
    )
    assert to_row_counts(counts) == {(0, 3, 5, 1): 1}


def test_edge_case_counts_match_reference_tokenizer(spark, vocabulary, library_counts):
    texts, ids = make_edge_case_rows()
    expected = Counter(
        (doc_id, *library_counts(text)) for doc_id, text in zip(ids, texts)
    )
    assert (
        to_row_counts(count_tokens(documents(spark, texts, ids), vocabulary))
        == expected
    )


def test_corpus_tokens_are_counted_without_shuffle(spark, data_dir, library_counts):
    counts = queries.word_piece_counts(spark, data_dir)
    assert "Exchange" not in plan_of(counts)
    assert to_row_counts(counts) == Counter(
        (row["doc_id"], *library_counts(row["text"]))
        for row in read_parquet_rows(data_dir)
    )
