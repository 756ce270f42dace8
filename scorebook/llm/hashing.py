"""Vectorized 64-bit word hashing for batches of texts, deterministic across machines."""

import sys
from collections.abc import Sequence

import numpy as np

from scorebook.llm.batches import lengths_to_offsets

GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Character classes: word separator, part of a word, or single-character word.
SEPARATOR, PART, WHOLE = 0, 1, 2

# Kana and CJK ideographs, which are written without spaces.
UNSPACED_SCRIPTS = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the text offsets."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), dtype="<u4")
    return code_points, lengths_to_offsets([len(text) + 1 for text in texts])


class WordHasher:
    """Tokenizes texts using a character class lookup table and hashes each word."""

    def __init__(self, char_classes: np.ndarray) -> None:
        self._roles = char_classes
        self._powers = self._inverse_powers = np.empty(0, dtype=np.uint64)

    @classmethod
    def between_spaces(cls) -> "WordHasher":
        """Create a hasher that splits words on ASCII whitespace."""
        char_classes = np.full(sys.maxunicode + 1, PART, dtype=np.uint8)
        char_classes[list(b" \t\n\v\f\r")] = SEPARATOR
        return cls(char_classes)

    @classmethod
    def alphanumeric(cls) -> "WordHasher":
        """Create a hasher whose words are alphanumeric runs or single kana and CJK characters."""
        char_classes = np.strings.isalnum(all_characters()).astype(np.uint8)
        for start, end in UNSPACED_SCRIPTS:
            char_classes[start:end] *= WHOLE
        return cls(char_classes)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, and each text's offset into that array."""
        code_points, offsets = to_code_points(texts)
        char_classes = self._roles.take(code_points)
        is_word_char = char_classes != SEPARATOR
        is_word_start = is_word_char.copy()
        is_word_start[1:] &= (char_classes[1:] != PART) | (char_classes[:-1] != PART)
        starts = np.flatnonzero(is_word_start)

        # Compute one polynomial hash over all characters, then rescale each word to start at power 1.
        self._extend_powers(len(code_points))
        terms = self._powers[: len(code_points)] * ((code_points + 1) * is_word_char)
        prefix_sums = np.cumsum(terms, out=terms).take(
            np.append(starts, len(code_points))[1:] - 1
        )
        hashes = np.diff(prefix_sums, prepend=np.uint64(0)) * self._inverse_powers.take(
            starts
        )
        return mix64(hashes), np.searchsorted(starts, offsets)

    def _extend_powers(self, length: int) -> None:
        if length > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(length + length // 8, base, dtype=np.uint64))
                for base in (GOLDEN_RATIO, pow(GOLDEN_RATIO, -1, 2**64))
            )
