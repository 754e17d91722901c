"""Encode text as token ids using a Hugging Face ``tokenizers`` file.

In a DataFrame, ids are packed into one binary value of little-endian unsigned 32-bit integers. Spark
transfers it with a single copy, and ``numpy.frombuffer(ids, "<u4")`` reads it without copying.
"""

import json
import os
import re
import uuid
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tapemill.llm.batches import WorkerSingleton
from tapemill.llm.task_files import read_bytes
from tapemill.llm.word_cache import WordCache, never_cut

ID_TYPE = np.dtype("<u4")

_WORDS_PER_TEXT = 100

# UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Normaliser and pre-tokenizer configs, in tokenizer file format, that process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class DocumentEncoder:
    """Produces the same ids as running the tokenizer on whole texts, and appends ``end_id`` to each text.

    Tokenizers known to process words independently run once per distinct word, which is several
    times faster. All others fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        config = json.loads(tokenizer_json)
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            _WHITESPACE_LEAD_BYTES
            + [t["content"].encode()[0] for t in config["added_tokens"]]
        ] = False
        if _is_wordwise(config):
            self._separator = f"\0{uuid.uuid4().hex[:12]}"
            self._tokenizer.add_special_tokens([self._separator])
            self._cache = WordCache(self._word_starts, self._encode_words)
        else:
            self._cache = WordCache(never_cut, self._encode_texts)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        ids, offsets = self._cache.encode(texts)
        return np.insert(ids, offsets[1:], self._end_id).astype(
            ID_TYPE
        ), offsets + np.arange(len(offsets))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: the last space or newline before a word, and a full stop or comma after one.

        Whitespace before a special token is not split.
        """
        split_mask = (data == ord(" ")) | (data == ord("\n"))
        split_mask[:-1] &= self._opens_word.take(data[1:])
        split_mask[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
            data[:-1] - ord("a") < 26
        )
        return split_mask

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches joined by a separator token, since per-call overhead costs as much as a word."""
        batches = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        texts = [self._separator.join([*batch, ""]) for batch in batches]
        ids = np.fromiter(chain.from_iterable(self._encode_texts(texts)), np.int32)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(self._separator))
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(words))), np.delete(ids, word_ends)
        )


def create_shared_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> WorkerSingleton[DocumentEncoder]:
    """Create an encoder shared by tasks. The file is read on the driver, so executors need no access to it."""
    return WorkerSingleton(
        spark, partial(DocumentEncoder, read_bytes(tokenizer_file), end_id)
    )


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of ``ids`` between consecutive offsets into a binary value."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    values = pa.py_buffer(ids.astype(ID_TYPE, copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, values]
    )


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    if not pre_tokenizer:
        return False
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizer_steps)
        and any(splitter.items() <= first.items() for splitter in _WORDWISE_SPLITTERS)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and all(_is_split_safe(token) for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _is_split_safe(token: dict) -> bool:
    is_context_dependent = (
        token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or token["single_word"]
    )
    return not (is_context_dependent or re.search(r"[\s.,]", token["content"]))
