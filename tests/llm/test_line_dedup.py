"""Test edit-distance line deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from smeltery.llm.edit_distance import (
    line_keys,
    bigram_sketches,
    passes_sketch_filter,
    is_within_edit_distance,
)
from smeltery.llm.line_dedup import dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 6])
def test_edit_distance_and_candidate_filters_on_random_pairs(max_edits):
    rng = random.Random(max_edits)
    for _ in range(700):
        alphabet = rng.choice(["ab", "abcdé😀"])
        left = "".join(
            rng.choices(
                alphabet, k=rng.choice([rng.randrange(12), rng.randrange(60), 130])
            )
        )
        right = "".join(
            apply_random_edits(rng, left, rng.randrange(2 * max_edits + 3), alphabet)
        )
        is_match = levenshtein(left, right) <= max_edits
        assert is_within_edit_distance(left, right, max_edits) == is_match
        if is_match:
            sorted_pair = pa.array(sorted([left, right], key=len))
            segments, probes, n_probes = line_keys(sorted_pair, max_edits)
            assert set(segments[0]) & set(probes[n_probes[0] :])
            assert passes_sketch_filter(
                bigram_sketches(sorted_pair)[0], bigram_sketches(sorted_pair), max_edits
            ).all()


def brute_force_line_dedup(rows, max_edits=3, min_chars=20):
    def is_duplicate(line, other):
        is_fuzzy_candidate = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return (
            line == other
            or is_fuzzy_candidate
            and levenshtein(line, other) <= max_edits
        )

    seen_lines, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for i, line in enumerate(lines):
            if line.strip(" \t\r\x0b\x0c"):
                removed_indices += [i] * any(
                    is_duplicate(line, other) for other in seen_lines
                )
                seen_lines.add(line)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id] = (doc_id, deduped_text, len(lines), tuple(removed_indices))
    return Counter(results[doc_id] for doc_id, _ in rows)


@pytest.mark.parametrize("chars_per_slice", [300, 2**20])
def test_dedup_lines_matches_brute_force(spark, chars_per_slice):
    rng = random.Random(3)
    originals = [
        " ".join(random_words(rng, 9))[:length]
        for length in (5, 19, 20, 21, 24, 35, 35, 35, 35)
    ]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(9), "xyz😀")
        )
        for _ in range(220)
    ] + ["", " "] * 9
    rows = list(
        enumerate(
            ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(50)]
            + EDGE_CASE_TEXTS
        )
    )
    rows += [rows[0], (None, rows[1][1]), (99, "a" * 20_000)]
    result = dedup_lines(documents(spark, rows), chars_per_slice=chars_per_slice)
    assert row_multiset(
        result, "doc_id", "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(rows)


def test_handles_long_lines_and_large_line_counts(spark):
    line = " ".join(random_words(random.Random(4), 30_000))
    rows = [
        (1, line),
        (2, f"x{line[:90_000]}y{line[90_001:-1]}"),
        (3, "again\n" * 100_000 + "end"),
    ]
    actual = row_multiset(dedup_lines(documents(spark, rows)), "doc_id", "text")
    assert actual == Counter([(1, line), (2, ""), (3, "again\nend")])


def test_deduplicates_lines_across_documents_with_same_id(spark):
    texts = [
        row.text
        for row in dedup_lines(
            documents(spark, [(1, "both\nleft"), (1, "both\nright")])
        ).collect()
    ]
    assert sorted("\n".join(texts).split()) == ["both", "left", "right"]
