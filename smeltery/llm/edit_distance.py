"""Segment signatures and bounded edit distance for strings, computed over code points.

Given `max_edits + 1` disjoint segments of a string, at least one is unchanged by the edits and has no more edits on
either side than there are segments on that side (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
"""

import numpy as np
import pyarrow as pa

from smeltery.llm.ragged import parent_indices
from smeltery.llm.words import code_points

SKETCH_BINS = 128

_HASH_BASE = 0x9E3779B97F4A7C15


def line_keys(
    lines: pa.Array, max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment keys (one row per line), the flattened probe keys, and the number of probes per line.

    A line's probes are substring hashes. They match a segment of every line within `max_edits` that is not longer.
    """
    chars, offsets = code_points(lines)
    lengths = np.diff(offsets)
    hashes = _SubstringHashes(chars)

    def hash_segments(
        line_ids: np.ndarray, widths: np.ndarray, shifted: bool
    ) -> np.ndarray:
        """Hash segments anchored at the nearer end of the line. Each may shift by its segment count from that end."""
        line_start = offsets[line_ids]
        length = lengths[line_ids]
        width = widths[line_ids]
        columns = []
        for segment in range(max_edits + 1):
            max_shift = min(segment, max_edits - segment)
            start = (
                max_shift * width
                if max_shift == segment
                else length - (max_shift + 1) * width
            )
            for shift in range(-max_shift, max_shift + 1) if shifted else [0]:
                columns.append(
                    hashes.of(
                        line_start + np.clip(start + shift, 0, length - width), width
                    )
                    + segment
                )
        return np.column_stack(columns)

    probe_widths = [
        _segment_widths(np.maximum(lengths - delta, 0), max_edits)
        for delta in range(max_edits + 1)
    ]
    probe_lines = [
        np.flatnonzero(widths != previous)
        for widths, previous in zip(probe_widths, [-1, *probe_widths])
    ]
    probes = np.concatenate(
        [
            hash_segments(ids, widths, shifted=True)
            for ids, widths in zip(probe_lines, probe_widths)
        ]
    )
    line_ids = np.concatenate(probe_lines)
    segment_keys = hash_segments(probe_lines[0], probe_widths[0], shifted=False)
    return (
        segment_keys,
        probes[np.argsort(line_ids, kind="stable")].ravel(),
        np.bincount(line_ids) * probes.shape[1],
    )


def _segment_widths(lengths: np.ndarray, max_edits: int) -> np.ndarray:
    """Return each line's segment width, truncated to five significant bits so that similar lengths share probes."""
    widths = lengths // (max_edits + 1)
    dropped_bits = np.maximum(np.frexp(widths)[1] - 5, 0)
    return widths >> dropped_bits << dropped_bits


class _SubstringHashes:
    """Polynomial hashes of arbitrary substrings, computed from prefix sums."""

    def __init__(self, chars: np.ndarray):
        powers, self._inverses = (
            np.full(len(chars) + 1, pow(_HASH_BASE, sign, 2**64), np.uint64)
            for sign in (1, -1)
        )
        np.cumprod(powers, out=powers)
        np.cumprod(self._inverses, out=self._inverses)
        powers[1:] *= chars
        self._sums = np.cumsum(powers, out=powers)

    def of(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        return (
            (self._sums[starts + widths] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)


def bigram_sketches(lines: pa.Array) -> np.ndarray:
    """Return hashed character bigram counts per line. One edit changes a sketch by an L1 distance of at most four."""
    chars, offsets = code_points(lines)
    line_ids = parent_indices(np.diff(offsets))
    bins = (
        (chars[:-1] * np.uint32(65599) + chars[1:]) * np.uint32(2654435761) >> 16
    ) % SKETCH_BINS
    flat_indices = (line_ids[1:] * SKETCH_BINS + bins)[line_ids[1:] == line_ids[:-1]]
    return (
        np.bincount(flat_indices, minlength=len(lines) * SKETCH_BINS)
        .astype(np.int8)
        .reshape(-1, SKETCH_BINS)
    )


def passes_sketch_filter(
    sketch: np.ndarray, candidates: np.ndarray, max_edits: int
) -> np.ndarray:
    """Check which candidate sketches may be within `max_edits`. Count overflow can only cause false positives."""
    return (
        np.abs(candidates - sketch).view(np.uint8).sum(axis=1, dtype=np.uint16)
        <= 4 * max_edits
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`.

    Uses Myers' bit-parallel algorithm on a band of `2 * max_edits + 1` diagonals that slides down one row per
    column (Hyyrö, 2003). The score tracks the diagonal that ends in the last cell. It never decreases, so the
    comparison exits early once it exceeds `max_edits`.
    """
    if len(left) < len(right):
        left, right = right, left
    score = len(left) - len(right)
    if score > max_edits:
        return False
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:]
    right = right[prefix_length:]

    band_mask = (2 << 2 * max_edits) - 1
    last_diagonal = 1 << max_edits + score
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    char_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(right) + max_edits):
        if row < len(left):
            char_mask, last_row = char_masks.get(left[row], (0, row))
            char_masks[left[row]] = (
                char_mask >> row - last_row | 1 << 2 * max_edits,
                row,
            )
        if row < max_edits:
            continue
        char_mask, last_row = char_masks.get(right[row - max_edits], (0, row))
        matches = char_mask >> row - last_row
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        score += not diagonal_zero & last_diagonal
        if score > max_edits:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
