"""Relative Lempel-Ziv parsing of word sequences against one indexed block of reference text."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Factor(NamedTuple):
    """A matched word span `start:end` of the parsed sequence, and the automaton `state` it reaches."""

    start: int
    end: int
    state: int


class ReferenceBlock:
    """A suffix automaton over passages, which must be added in ascending `doc_id` order.

    Each state records the first document containing its word sequences, so one index supports any `doc_id` cutoff.
    """

    def __init__(self) -> None:
        self._arcs: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._source = [0]
        self._last = 0

    def add(self, doc_id: int, words: Sequence[bytes]) -> None:
        """Index a passage, terminated by a None sentinel so that no factor extends into the next passage."""
        transitions = self._arcs
        suffix_link = self._link
        max_length = self._longest
        for word in (*words, None):
            state = self._last
            new_state = self._new_state({}, 0, max_length[self._last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_link[state]
            if state >= 0:
                target = suffix_link[new_state] = transitions[state][word]
                if max_length[target] > max_length[state] + 1:
                    clone = self._new_state(
                        dict(transitions[target]),
                        suffix_link[target],
                        max_length[state] + 1,
                        self._source[target],
                    )
                    suffix_link[target] = suffix_link[new_state] = clone
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = suffix_link[state]
            self._last = new_state

    def factors(self, words: Sequence[bytes], before: int) -> Iterator[Factor]:
        """Greedily parse `words` into longest matches from documents with ids below `before`, skipping literals."""
        start = 0
        while start < len(words):
            state, end = 0, start
            while end < len(words) and (
                next_state := self._step(state, words[end], before)
            ):
                state, end = next_state, end + 1
            if end > start:
                yield Factor(start, end, state)
            start = max(end, start + 1)

    def duplicate_spans(
        self, words: Sequence[bytes], before: int, min_words: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, source) spans covering every window of `min_words` words found in an earlier document."""
        previous = None
        for factor in self.factors(words, before):
            if (
                previous
                and previous.end == factor.start
                and factor.end - previous.start > min_words
            ):
                for boundary_match in self._across_boundary(
                    words, previous, factor, before, min_words
                ):
                    yield boundary_match.start, boundary_match.end, self._source[
                        boundary_match.state
                    ]
            if factor.end - factor.start >= min_words:
                yield factor.start, factor.end, self._source[factor.state]
            previous = factor

    def _across_boundary(
        self,
        words: Sequence[bytes],
        left: Factor,
        right: Factor,
        before: int,
        min_words: int,
    ) -> list[Factor]:
        """Find long matches that the greedy parse split between `left` and `right`. None can extend beyond them."""
        matches_by_start = {}
        state, length = left.state, left.end - left.start
        for position in range(right.start, min(right.end, right.start + min_words - 1)):
            while not (next_state := self._step(state, words[position], before)):
                state = self._link[state]
                length = self._longest[state]
            state, length = next_state, length + 1
            if length >= min_words:
                matches_by_start[position + 1 - length] = Factor(
                    position + 1 - length, position + 1, state
                )
        return list(matches_by_start.values())

    def _step(self, state: int, word: bytes, before: int) -> int:
        """Return the next state, or 0 if no earlier document extends the match with `word`."""
        next_state = self._arcs[state].get(word, 0)
        return next_state if self._source[next_state] < before else 0

    def _new_state(
        self, transitions: dict, suffix_link: int, max_length: int, source_id: int
    ) -> int:
        self._arcs.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        self._source.append(source_id)
        return len(self._arcs) - 1
