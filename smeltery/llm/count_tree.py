"""An R-tree over count vectors, for finding sets with a high Jaccard similarity.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum of two vectors'
element-wise minima is an upper bound on the sets' overlap. The bound also holds against the upper corner of a bounding
box, so entire subtrees can be pruned (Zhang, Wu, Wang and Xing, "A transformation-based framework for KNN set
similarity search", TKDE 2020).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from smeltery.llm.ragged import lengths_to_offsets

FANOUT = 8
LEAF_SIZE = 32
MIN_GROUPS, MAX_GROUPS = 16, 4096


@dataclass(frozen=True)
class _Box:
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: list["_Box"]


class CountTree:
    """An index over sets of hashed tokens. A set's size may include tokens omitted because they are unique to it."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: Sequence[int], threshold: Fraction
    ):
        self._sets = [np.sort(tokens) for tokens in sets]
        self._sizes = np.array(sizes, np.int64)
        self._threshold = threshold
        n_buckets = int(np.clip(self._sizes.mean(), MIN_GROUPS, MAX_GROUPS))
        self._points = np.array(
            [np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in sets],
            np.int32,
        )
        self._root = self._pack(np.arange(len(sets)))

    def partners(
        self, query_id: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the ids and overlaps of candidates whose similarity to set `query_id` meets the threshold.

        The caller may clear more entries of `candidate_mask` between leaves.
        """
        point = self._points[query_id]
        size = self._sizes[query_id]
        stack = [self._root]
        while stack:
            box = stack.pop()
            members = box.members[candidate_mask[box.members]]
            if not len(members) or not self._reaches(
                np.minimum(point, box.upper_corner).sum(), size, box.least_size
            ):
                continue
            if box.children:
                stack.extend(box.children)
                continue
            upper_bounds = np.minimum(point, self._points[members]).sum(axis=1)
            candidate_ids = members[
                self._reaches(upper_bounds, size, self._sizes[members])
            ]
            if len(candidate_ids):
                overlaps = self._overlaps(query_id, candidate_ids)
                is_similar = self._reaches(overlaps, size, self._sizes[candidate_ids])
                yield candidate_ids[is_similar], overlaps[is_similar]

    def _pack(self, members: np.ndarray) -> _Box:
        """Bulk-load top-down, splitting each box along its widest dimension. Set size counts as a dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > LEAF_SIZE:
            coordinates = np.column_stack([sizes, points])
            order = np.argsort(
                -coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable"
            )
            n_children = min(FANOUT, -(-len(members) // LEAF_SIZE))
            children = [
                self._pack(part) for part in np.array_split(members[order], n_children)
            ]
        return _Box(members, points.max(axis=0), sizes.min(), children)

    def _reaches(
        self, overlap: np.ndarray, size: int, other_size: np.ndarray
    ) -> np.ndarray:
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            size + other_size - overlap
        )

    def _overlaps(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        query_tokens = self._sets[query_id]
        sets = [self._sets[candidate_id] for candidate_id in candidate_ids]
        tokens = np.concatenate(sets)
        in_query = (
            query_tokens.take(np.searchsorted(query_tokens, tokens), mode="clip")
            == tokens
        )
        return np.add.reduceat(
            in_query,
            lengths_to_offsets([len(tokens) for tokens in sets])[:-1],
            dtype=np.int64,
        )
