"""Vectorised word tokenization, and 64-bit hashing of words and word n-grams."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.ragged import lengths_to_offsets, concat_ranges

# Word character classes. Each treats all non-ASCII characters alike, so it can be applied directly to UTF-8 bytes.
NON_SPACE = rb"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words `offsets[t]:offsets[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: bytes) -> "Words":
        """Split each text into maximal runs of `char_class`. Null texts have no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_offsets = utf8_bytes(terminated)
        table = bytes(
            re.match(char_class, bytes([byte])) is not None for byte in range(256)
        )
        in_word = np.frombuffer(b"\0" + data.translate(table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = binary_slices(self.data, boundaries).view(
            pa.large_string()
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        remaining = np.repeat(lengths, n_chunks) - chunk_offsets
        u64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        chunks = (
            u64_view[np.repeat(self.starts, n_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining.view(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, with the total length as the last offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `utf8_bytes`, but return Unicode code points and character offsets."""
    points = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def binary_slices(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed hash of each sliding window of `width` hashes."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes.view(np.int64)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes, after ASCII lowercasing.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts), NON_SPACE)
    offsets = lengths_to_offsets(np.maximum(words.counts, shingle_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = rolling_hashes(padded, shingle_words)
    n_shingles = np.where(words.counts > 0, np.diff(offsets) - shingle_words + 1, 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), n_shingles.tolist())
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    """Return the offsets at which to merge neighbouring windows until they span `width` elements."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]
