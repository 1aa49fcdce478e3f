"""Vectorized pre-tokenization for byte-level BPE.

A word is a run of letters, numbers or symbols, including its leading space; an English contraction; or whitespace.
Character classes come from the `tokenizers` library, because its Unicode version differs from Python's.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from smeltery.llm.ragged import concat_ranges

# Suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _WHITE = range(5)


class PreTokenizer:
    """A byte-level pre-tokenizer that caches character classes."""

    def __init__(self) -> None:
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._library = ByteLevel(add_prefix_space=False)

    def word_edges(
        self, data: bytes, text_offsets: np.ndarray, atomic_spans: np.ndarray
    ) -> np.ndarray:
        """Return each word's byte offset in the UTF-8 texts, then the end offset. Each atomic span is one word."""
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
        )
        atomic_spans = np.searchsorted(byte_offsets, atomic_spans)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[np.searchsorted(byte_offsets, text_offsets)] = (
            is_hard_boundary[atomic_spans]
        ) = True

        classes = self._classes_of(code_points)
        is_whitespace = classes == _WHITE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
            precedes_word & (code_points[:-1] == ord(" "))
        )
        is_word_start[:-2] |= precedes_word

        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_word_start[
            concat_ranges(
                atomic_spans[:, 0] + 1, atomic_spans[:, 1] - atomic_spans[:, 0] - 1
            )
        ] = False
        return byte_offsets[np.flatnonzero(is_word_start)]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        uncached = np.unique(code_points[classes == _UNKNOWN])
        for code_point in uncached:
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _SIGN))
            matches = (
                char_class
                for probe, char_class in probes
                if len(self._library.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _WHITE)
        return self._classes.take(code_points) if len(uncached) else classes
