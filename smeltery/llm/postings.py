"""Posting list compression and phrase matching for a single index segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from smeltery.llm.ragged import (
    batch_bounds,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from smeltery.llm.words import binary_slices, utf8_bytes

CANDIDATES_PER_BATCH = 2**19

_POSITION_BITS = 32


def pack_positions(positions: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Delta-encode each ascending list as varints: seven bits per byte, with the high bit marking the last byte."""
    offsets = lengths_to_offsets(counts)
    deltas = np.diff(positions, prepend=0)
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    n_bytes = 1 + sum(
        (deltas >= 1 << bits).view(np.int8) for bits in range(7, _POSITION_BITS, 7)
    )
    byte_offsets = lengths_to_offsets(n_bytes)
    packed = (np.repeat(deltas, n_bytes) >> 7 * concat_ranges(0, n_bytes)).astype(
        np.uint8
    ) & 127
    packed[byte_offsets[1:] - 1] |= 128
    return binary_slices(packed.tobytes(), byte_offsets[offsets]).cast(pa.binary())


def unpack_positions(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode the position lists encoded by `pack_positions`."""
    data = np.frombuffer(utf8_bytes(packed)[0], np.uint8)
    n_bytes = np.diff(np.flatnonzero(data >= 128), prepend=-1)
    deltas = np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * concat_ranges(0, n_bytes),
        lengths_to_offsets(n_bytes)[:-1],
    )
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(counts)[:-1]], counts
    )


class Postings:
    """A segment's posting lists for term ids 0, 1, 2, ..., where term `t` has `counts[t]` positions."""

    def __init__(self, positions: np.ndarray, counts: np.ndarray):
        self._positions = positions
        self._counts = counts
        self._offsets = lengths_to_offsets(counts)
        # Flatten all lists into one sorted key array, with gaps between terms and a sentinel at each end.
        self._keys = np.concatenate(
            [[-(2**62)], self._key(parent_indices(counts), positions), [2**62]]
        )

    def of(self, term: int) -> np.ndarray:
        """Return the positions of a term."""
        return self._positions[self._offsets[term] : self._offsets[term + 1]]

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches for a matrix of phrases, as (row indices, starts, ends).

        A match contains the phrase's terms in order, with at most `slop` intervening words. Only the shortest match
        is returned for each matching position of the phrase's rarest term.
        """
        frequencies = self._counts[phrases]
        candidates = np.flatnonzero(frequencies.all(axis=1))
        frequency_order = np.argsort(frequencies[candidates], axis=1, kind="stable")
        for batch_start, batch_end in batch_bounds(
            frequencies[candidates].min(axis=1), CANDIDATES_PER_BATCH
        ):
            terms = phrases[candidates[batch_start:batch_end]]
            order = frequency_order[batch_start:batch_end]
            rows, anchors = self._intersect(terms, order, slop)
            starts, ends = self._tightest(terms[rows], order[rows, 0], anchors)
            within_slop = ends - starts <= phrases.shape[1] + slop
            yield candidates[batch_start:batch_end][rows[within_slop]], starts[
                within_slop
            ], ends[within_slop]

    def _intersect(
        self, terms: np.ndarray, order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect each phrase's posting lists, rarest first, allowing for term offsets and `slop`."""
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        rows = parent_indices(self._counts[rarest])
        anchors = self._positions[
            concat_ranges(self._offsets[rarest], self._counts[rarest])
        ]
        for rank in range(1, terms.shape[1]):
            term_idx = order[rows, rank]
            distance = term_idx - order[rows, 0]
            min_position = anchors + distance - np.where(distance < 0, slop, 0)
            in_range = (
                self._next(terms[rows, term_idx], min_position) <= min_position + slop
            )
            rows, anchors = rows[in_range], anchors[in_range]
        return rows, anchors

    def _tightest(
        self, terms: np.ndarray, pivots: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span containing each row's terms in order, with its pivot term fixed at its anchor."""
        starts, ends = anchors.copy(), anchors + 1
        for term_idx in range(terms.shape[1]):
            after_pivot = pivots < term_idx
            ends[after_pivot] = (
                self._next(terms[after_pivot, term_idx], ends[after_pivot]) + 1
            )
        for term_idx in reversed(range(terms.shape[1])):
            before_pivot = pivots > term_idx
            starts[before_pivot] = self._previous(
                terms[before_pivot, term_idx], starts[before_pivot]
            )
        return starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment if none."""
        return self._keys.take(
            np.searchsorted(self._keys, self._key(terms, positions)), mode="clip"
        ) - self._key(terms)

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative value if none."""
        indices = np.searchsorted(self._keys, self._key(terms, positions)) - 1
        return self._keys.take(indices, mode="clip") - self._key(terms)

    @staticmethod
    def _key(terms: np.ndarray, positions: np.ndarray | int = 0) -> np.ndarray:
        return (terms.astype(np.int64) << _POSITION_BITS + 1) + positions
