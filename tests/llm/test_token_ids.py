import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapemill.llm import queries
from tapemill.llm.batches import split_batches_by_size
from tapemill.llm.token_ids import DocumentEncoder
from tapemill.llm.word_cache import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_random_texts

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "The",
    "é",
    "́",
    "Σ",
    "'s",
    "1",
    ".",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*FRAGMENTS, ",", "<", "<|endoftext|>"])).map("".join)
    | st.text()
)


@pytest.fixture(
    scope="module",
    params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER, "with a prefix space"],
)
def both(request):
    """Return a reference ``Tokenizer`` and a ``DocumentEncoder`` built from the same config."""
    name = request.param if request.param.endswith(".json") else queries.BYTE_TOKENIZER
    config = json.loads(Path(queries.tokenizer_file(name)).read_bytes())
    if name != request.param:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Tokenizer.from_str(json.dumps(config)), DocumentEncoder(
        json.dumps(config).encode(), end_id=2
    )


@settings(deadline=None, max_examples=300)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_token_ids_match_reference_tokenizer(both, texts):
    reference_tokenizer, encoder = both
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(("max_bytes", "repeats_work"), [(1 << 20, False), (100, True)])
def test_cache_eviction_does_not_change_results(max_bytes, repeats_work):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordCache(lambda data: data == ord(" "), encode, max_bytes)
    for text in generate_random_texts(50):
        assert cache.encode(pa.array([text]))[0].tolist() == list(text.encode())
    assert (len(cache_misses) > len(set(cache_misses))) == repeats_work


def test_batches_are_split_by_text_size():
    texts = ["abc"] * 10 + ["x" * 100, ""] + ["abc"] * 10
    slices = [
        batch["text"].to_pylist()
        for batch in split_batches_by_size([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(batch_texts[1:])) < 10 for batch_texts in slices)
