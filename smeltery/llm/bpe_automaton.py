"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Construction starts from one state with a self-loop for every byte. Each merge of `left` and `right` then adds a
transition with the merged label alongside every `left` transition, and redirects the `left` transitions to a copy of
their target state that has no `right` transition (Berglund, Martens and van der Merwe, "Constructing a BPE
tokenization DFA", CIAA 2024). Every word corresponds to exactly one path, which is its encoding.

All transitions with the same label share a target state, so the table only stores the labels missing from each state.
If `right` is missing, so is every later label that starts with it. Labels are ordered so that these form one range.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from smeltery.llm.ragged import merge_spans, lengths_to_offsets, find_runs

START = 0


class AutomatonTables(NamedTuple):
    """The compiled automaton. Transitions are indexed by label, and the first five arrays have one entry per label."""

    token_id: np.ndarray
    length: np.ndarray
    target: np.ndarray
    column: np.ndarray
    next_shorter: np.ndarray
    # Start and end of each run of missing transitions, as row-major indices into the state-by-column table.
    missing_runs: np.ndarray
    # Trie of the labels: edge n is encoded as node * 256 + byte and leads to node n + 1.
    trie_edges: np.ndarray
    trie_labels: np.ndarray


class _DerivedState(NamedTuple):
    """A copy of state `original` without the label `lacking`, created when there were `n_labels` labels."""

    original: int
    lacking: int
    n_labels: int


class _AutomatonBuilder:
    def __init__(self) -> None:
        self.labels = [bytes([byte]) for byte in range(256)]
        self.number = {label: label_id for label_id, label in enumerate(self.labels)}
        self.target = [START] * 256
        self.left_part = [-1] * 256
        self.states: list[_DerivedState | None] = [None]

    def merge(self, left_label: bytes, right_label: bytes) -> None:
        """Apply a merge rule, skipping it if no path contains the two labels consecutively."""
        left = self.number.get(left_label)
        right = self.number.get(right_label)
        if left is None or right is None or not self._has_arc(self.target[left], right):
            return
        self.states.append(_DerivedState(self.target[left], right, len(self.labels)))
        self.number[left_label + right_label] = len(self.labels)
        self.labels.append(left_label + right_label)
        self.left_part.append(left)
        self.target.append(self.target[right])
        self.target[left] = len(self.states) - 1

    def _has_arc(self, state: int, label: int) -> bool:
        extension_by_prefix = {label: len(self.labels)}
        while self.left_part[label] >= 0:
            extension_by_prefix[self.left_part[label]] = label
            label = self.left_part[label]
        while derived_state := self.states[state]:
            if (
                extension_by_prefix.get(derived_state.lacking, -1)
                >= derived_state.n_labels
            ):
                return False
            state = derived_state.original
        return True

    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each label's column and the width of each state's missing range, which starts at its `lacking` label.

        Each label is followed by the labels that extend it, newest first.
        """
        n_labels = len(self.labels)
        subtree_sizes = [1] * n_labels
        relative_offsets = [0] * n_labels
        widths = [0] * len(self.states)
        for state in reversed(range(1, len(self.states))):
            _, missing_label, label = self.states[state]
            relative_offsets[label] = subtree_sizes[self.left_part[label]]
            subtree_sizes[self.left_part[label]] += subtree_sizes[label]
            widths[state] = subtree_sizes[missing_label]
        columns = lengths_to_offsets(subtree_sizes[:255]).tolist()
        for label in range(256, n_labels):
            columns.append(columns[self.left_part[label]] + relative_offsets[label])
        return np.array(columns), np.array(widths)

    def missing_runs(
        self, columns: np.ndarray, widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the runs of missing transitions for all reachable states, including runs inherited from ancestors."""
        parents, missing_labels, _ = np.array([(START, 0, 0), *self.states[1:]]).T
        reachable = np.unique(self.target)
        for rows in np.array_split(reachable, len(reachable) // 1024 + 1):
            starts, ends, states = [], [], rows
            while len(states):
                rows = rows[states != START]
                states = states[states != START]
                starts.append(rows * len(columns) + columns[missing_labels[states]])
                ends.append(starts[-1] + widths[states])
                states = parents[states]
            yield np.column_stack(
                merge_spans(np.concatenate(starts), np.concatenate(ends))
            ).ravel()


def compile_merges(
    merges: Sequence[tuple[bytes, bytes]], token_ids: dict[bytes, int]
) -> AutomatonTables:
    """Compile merge rules, given in rank order, into automaton tables."""
    builder = _AutomatonBuilder()
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if not known_tokens >= {left, right}:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before those that form its parts"
            )
        known_tokens.add(left + right)
        builder.merge(left, right)

    edges, trie_labels, next_shorter = {}, [-1], []
    for label in builder.labels:
        node, longest_prefix = 0, -1
        for length, byte in enumerate(label, start=1):
            longest_prefix = (
                trie_labels[node] if trie_labels[node] >= 0 else longest_prefix
            )
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            if node == len(trie_labels):
                trie_labels.append(builder.number.get(label[:length], -1))
        next_shorter.append(longest_prefix)

    columns, widths = builder.columns()
    missing_runs = np.concatenate(list(builder.missing_runs(columns, widths)))
    return AutomatonTables(
        token_id=np.array([token_ids[label] for label in builder.labels], np.int32),
        length=np.array([len(label) for label in builder.labels]),
        target=np.array(builder.target),
        column=columns,
        next_shorter=np.array(next_shorter),
        missing_runs=missing_runs.astype(
            np.min_scalar_type(len(builder.states) * len(columns))
        ),
        trie_edges=np.array(list(edges)),
        trie_labels=np.array(trie_labels),
    )


def encode_words(
    tables: AutomatonTables, data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the non-empty words concatenated in `data`, returning token ids and each word's offset into them.

    The search is vectorized across words. Each word takes the longest transition from its current state that matches
    its next bytes, and backtracks to a shorter one at a dead end. Only one path leads to any position, so no position
    is entered twice.
    """
    longest_match = _longest_labels(tables, np.frombuffer(data, np.uint8), offsets)
    # The label ending at each byte on the current path. The extra last entry is a start-of-word sentinel.
    path = np.full(len(data) + 1, -1)
    starts = offsets[:-1]
    ends = offsets[1:]
    positions = offsets[:-1]
    labels = longest_match[positions]
    while len(positions):
        previous = path[np.where(positions > starts, positions - 1, -1)]
        backtrack = labels < 0
        advance = ~backtrack
        to_check = np.flatnonzero(advance & (previous >= 0))
        advance[to_check] = _has_arcs(
            tables, tables.target[previous[to_check]], labels[to_check]
        )

        path[positions[backtrack] - 1] = -1
        positions = (
            positions
            + advance * tables.length[labels]
            - backtrack * tables.length[previous]
        )
        path[positions[advance] - 1] = labels[advance]
        labels = np.where(
            advance,
            longest_match[positions],
            tables.next_shorter[np.where(backtrack, previous, labels)],
        )
        active = np.flatnonzero(positions < ends)
        starts = starts[active]
        ends = ends[active]
        positions = positions[active]
        labels = labels[active]
    last_bytes = np.flatnonzero(path >= 0)
    return tables.token_id[path[last_bytes]], np.searchsorted(last_bytes, offsets)


def _has_arcs(
    tables: AutomatonTables, states: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Check which (state, label) transitions exist. Lookups are sorted and deduplicated for CPU cache locality."""
    keys = (states * len(tables.column) + tables.column[labels]).astype(
        tables.missing_runs.dtype
    )
    order = np.argsort(keys)
    starts, run_lengths = find_runs(keys[order])
    exists = np.empty(len(keys), bool)
    exists[order] = np.repeat(
        np.searchsorted(tables.missing_runs, keys[order[starts]], "right") % 2 == 0,
        run_lengths,
    )
    return exists


def _longest_labels(
    tables: AutomatonTables, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the longest label that matches at each position without crossing a word boundary."""
    edges = pd.Index(tables.trie_edges)
    word_ends = np.repeat(offsets[1:], np.diff(offsets))
    longest_match = np.append(data.astype(np.int64), -1)
    positions = np.arange(len(data))
    nodes = longest_match[:-1] + 1
    for depth in range(1, tables.length.max()):
        in_bounds = np.flatnonzero(positions + depth < word_ends[positions])
        positions = positions[in_bounds]
        nodes = edges.get_indexer(nodes[in_bounds] * 256 + data[positions + depth]) + 1
        positions = positions[nodes > 0]
        nodes = nodes[nodes > 0]
        if not len(positions):
            break
        labels = tables.trie_labels[nodes]
        longest_match[positions[labels >= 0]] = labels[labels >= 0]
    return longest_match
