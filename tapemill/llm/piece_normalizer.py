"""SentencePiece normalization that tracks the source offset of each output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"

_MARK_BYTES = SPACE_MARK.encode()
_SPACE = ord(" ")

# Bit fields of a 32-bit unit in the double-array trie of a compiled character map.
_LABEL_MASK = 0x800000FF
_HAS_LEAF = 0x100
_OFFSET_IS_SCALED = 0x200
_OFFSET_SHIFT = 10
_VALUE_MASK = 0x7FFFFFFF


class CharacterMap:
    """A model's compiled normalization rules, stored as trie size, trie and null-terminated replacements.

    ``protected`` symbols are never rewritten and take precedence over the rules.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._offsets = (self._units >> _OFFSET_SHIFT) * np.where(
            self._units & _OFFSET_IS_SCALED, 256, 1
        )
        self._replacements = compiled[trie_end:]
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % protected_pattern) if protected else None
        )

    def rewrite(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Apply the rules by leftmost-longest match. Return the result and each byte's source offset."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_offsets = np.repeat(starts, np.diff(starts, append=len(data)))
        parts, alignment, pos = [], [], 0
        for start, (length, replacement) in sorted(
            self._longest_matches(text, starts).items()
        ):
            if start >= pos:
                parts += [text[pos:start], replacement]
                alignment += [char_offsets[pos:start], np.full(len(replacement), start)]
                pos = start + length
        return b"".join([*parts, text[pos:]]), np.concatenate(
            [*alignment, char_offsets[pos:]]
        )

    def _longest_matches(
        self, text: bytes, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map start offsets to (length, replacement), traversing the trie bytewise from all starts at once."""
        data = np.frombuffer(text, np.uint8)
        matches = {}
        depth = 0
        nodes = np.zeros(len(starts), np.int64)
        while len(self._units) and len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ self._offsets[nodes] ^ labels
            depth += 1
            is_match = self._units[nodes] & _LABEL_MASK == labels
            has_leaf = is_match & (self._units[nodes] & _HAS_LEAF != 0)
            values = (
                self._units[nodes[has_leaf] ^ self._offsets[nodes[has_leaf]]]
                & _VALUE_MASK
            )
            for start, value in zip(starts[has_leaf].tolist(), values.tolist()):
                matches[start] = (
                    depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
            is_active = is_match & (starts + depth < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]
        if self._protected:
            matches.update(
                (match.start(), (len(match[1]), match[1]))
                for match in self._protected.finditer(text)
            )
        return matches


@dataclass(frozen=True)
class Normalizer:
    character_map: CharacterMap
    adds_leading_space: bool
    squeezes_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, plus a final end offset."""
        result, alignment = self.character_map.rewrite(text)
        if self.squeezes_spaces:
            result, alignment = _collapse_spaces(result, alignment)
        alignment = np.append(alignment, len(text))
        if text and self.adds_leading_space:
            result = b" " + result
            alignment = np.append(
                alignment[0] if self.squeezes_spaces else 0, alignment
            )
        widths = np.where(
            np.frombuffer(result + b".", np.uint8) == _SPACE, len(_MARK_BYTES), 1
        )
        result = result.replace(b" ", _MARK_BYTES)
        alignment = np.repeat(alignment.astype(np.int32), widths)
        end = len(result)
        while self.squeezes_spaces and result.endswith(_MARK_BYTES, 0, end):
            end -= len(_MARK_BYTES)
        return result[:end], alignment[: end + 1]


def _collapse_spaces(text: bytes, alignment: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse other runs to the spaces produced by their first source character."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == _SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | (
        (run_starts > 0) & (np.append(alignment, -1)[run_starts] == alignment)
    )
    return data[keep_mask].tobytes(), alignment[keep_mask]
