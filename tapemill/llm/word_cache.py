"""Cache word encodings so that each distinct word is tokenised once instead of at every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapemill.llm.batches import text_bytes

CACHE_BYTES = 64 * 1024 * 1024

_WORDS_PER_CALL = 2_000
_INT_LIST_TYPE = pa.list_(pa.int32())


class WordCache:
    """Splits texts into words and caches the integers that ``encode`` returns for each word.

    ``find_word_starts`` returns a mask of the bytes before which a text can be split without changing its encoding.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], list[list[int]] | pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._word_starts = find_word_starts
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._numbers = pa.array([], _INT_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word encodings and the offsets that delimit each text."""
        data, text_offsets = text_bytes(texts)
        split_mask = np.append(self._word_starts(data), True)
        # Ignore a split point on a text's last byte, since it may depend on the start of the next text.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        splits = np.flatnonzero(split_mask).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        encoded = self._numbers.take(cache_indices[words.indices.to_numpy()])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(splits, text_offsets)
        ].astype(np.int64)

    def _places_of(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        while self._words.nbytes + self._numbers.nbytes > self._max_bytes:
            # Evict the newer half, since frequent words tend to be cached early.
            half = len(self._words) // 2
            self._words, self._numbers = self._words[:half], self._numbers[:half]
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._add(distinct_words.take(misses))
        return cache_indices

    def _add(self, words: pa.StringArray) -> None:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = [
            pa.array(self._encode(batch.to_pylist()), _INT_LIST_TYPE)
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._numbers = pa.concat_arrays([self._numbers, *encoded])


def never_cut(data: np.ndarray) -> np.ndarray:
    """Return an all-false split mask, for tokenizers that must process whole texts."""
    return np.zeros(len(data), bool)
