"""Count greedy longest-match WordPiece tokens in linear time without materialising them (Song et al., 2021).

The vocabulary is stored as a trie. Each node has a failure link to follow when the next character has no
transition, and the number of pieces to emit when following it, so matching never backtracks.
"""

from collections import deque
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tapemill.llm.batches import WorkerSingleton, map_text_batches
from tapemill.llm.piece_normalizer import SPACE_MARK
from tapemill.llm.task_files import read_bytes
from tapemill.llm.word_cache import WordCache

CONTINUATION_PREFIX = "##"

# Unicode punctuation and all ASCII symbols. Each of these characters counts as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


def count_tokens(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, n_unknown`` for every row, including duplicates and null ids.

    Words are split on whitespace and punctuation. A word that cannot be tokenised with the vocabulary counts
    as a single unknown token. Word length is unlimited. All counts are zero for an empty text.
    """
    piece_counter = WorkerSingleton(
        docs.sparkSession, partial(_build_piece_counter, list(vocabulary))
    )

    def count_batch(texts: pa.StringArray) -> list[np.ndarray]:
        piece_counts, offsets = piece_counter.get().encode(texts)
        unknown_counts = _sum_segments(piece_counts == 0, offsets)
        return [
            np.diff(offsets),
            _sum_segments(piece_counts, offsets) + unknown_counts,
            unknown_counts,
        ]

    return map_text_batches(
        docs.select("doc_id", "text"),
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
    )


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece ``.model`` file.

    For a SentencePiece model, pieces with a leading space marker are word-initial and the rest are
    continuation pieces. Single characters are included in both forms.
    """
    if not path.endswith(".model"):
        return read_bytes(path).decode().split()
    model = SentencePieceProcessor(model_proto=read_bytes(path))
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    initial_pieces = {
        piece.lstrip(SPACE_MARK)
        for piece in pieces
        if piece.startswith(SPACE_MARK) or len(piece) == 1
    }
    return sorted(initial_pieces - {""}) + [
        CONTINUATION_PREFIX + piece
        for piece in pieces
        if not piece.startswith(SPACE_MARK)
    ]


class LongestMatchAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Sequence[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            node = queue.popleft()
            for character, child in self._children[node].items():
                link = (
                    (_CONTINUATION_ROOT, 1)
                    if child in terminal_nodes
                    else self._fall_back(node, character)
                )
                self._failure[child], self._popped[child] = link
                queue.append(child)

    def count(self, word: str) -> int:
        """Return the number of pieces in the word, or 0 if greedy matching fails."""
        node, num_pieces = _WORD_ROOT, 0
        for character in word:
            child = self._children[node].get(character)
            if child is None:
                child, num_popped = self._fall_back(node, character)
                if child is None:
                    return 0
                num_pieces += num_popped
            node = child
        while node != _CONTINUATION_ROOT:
            if node is None:
                return 0
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
        return num_pieces

    def _fall_back(self, node: int, character: str) -> tuple[int | None, int]:
        """Follow failure links until the character matches. Return the next node and the popped piece count."""
        num_popped = 0
        while self._failure[node] is not None:
            node, num_popped = self._failure[node], num_popped + self._popped[node]
            if character in self._children[node]:
                return self._children[node][character], num_popped
        return None, 0

    def _insert(self, piece: str) -> int:
        node = (
            _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node


def _build_piece_counter(vocabulary: list[str]) -> WordCache:
    """Build a cached encoder that maps texts to per-word piece counts."""
    count_pieces = LongestMatchAutomaton(vocabulary).count
    return WordCache(
        lambda data: (data == ord(" ")) | (data == ord("\n")),
        lambda segments: [
            [count_pieces(word) for word in _WORD.findall(segment)]
            for segment in segments
        ],
    )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])
