"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from smeltery.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm.support import (
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
    with_edge_case_rows,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def find_similar_pairs(rows, threshold_percent=75):
    shingle_sets = {shingles(text) for _, text in rows} - {frozenset()}
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def brute_force_groups(rows, threshold_percent=75):
    groups = {shingles(text): {shingles(text)} for _, text in rows}
    for a, b in find_similar_pairs(rows, threshold_percent):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]

    def get_component_id(shingle_set):
        return min(
            (
                doc_id
                for doc_id, other in doc_shingles
                if other in groups[shingle_set] and doc_id is not None
            ),
            default=None,
        )

    return [
        (
            doc_id,
            len(shingle_set),
            get_component_id(shingle_set) if shingle_set else doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base_words = random_words(rng, 90)
    chain_words = random_words(rng, 200)
    long_doc = random_words(rng, 8000)
    word_lists = [
        apply_random_edits(
            rng, base_words, rng.randrange(6), random_words(rng, 2) + ["new"]
        )
        for _ in range(120)
    ]
    word_lists += [base_words + random_words(rng, rng.randrange(45)) for _ in range(30)]
    word_lists += [chain_words[start : start + 60] for start in range(0, 140, 7)]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 200, ["new"]),
        apply_random_edits(rng, long_doc, 900, ["new"]),
    ]
    # Add pairs exactly at and just below the similarity threshold.
    for n_words, prefix_length in ((8, 7), (104, 79), (104, 78)):
        words = random_words(rng, n_words)
        word_lists += [words, words[:prefix_length]]
    return with_edge_case_rows(
        [
            *map(" ".join, word_lists),
            "Few Words",
            "few\twords",
            "few words more",
            "É",
            "é",
            "",
            "la " * 50,
        ]
    )


@pytest.mark.parametrize(
    ("percent", "shingles_per_slice"),
    [(75, 200_000), (75, 1500), (50, 4000), (100, 4000)],
)
def test_components_match_brute_force(spark, rows, percent, shingles_per_slice):
    components = jaccard_components(
        documents(spark, rows), percent / 100, shingles_per_slice=shingles_per_slice
    )
    assert row_multiset(components) == Counter(brute_force_groups(rows, percent))


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    indexed_rows = list(enumerate(text for _, text in rows))
    pairs, members = jaccard_pairs(
        documents(spark, indexed_rows), shingles_per_slice=4000
    )
    sets_by_id = {
        row.set_id: shingles(indexed_rows[row.doc_id][1]) for row in members.collect()
    }
    actual = Counter(
        (frozenset([sets_by_id[a], sets_by_id[b]]), similarity)
        for a, b, similarity in pairs.collect()
    )
    assert actual == Counter(
        (frozenset([a, b]), len(a & b) / len(a | b))
        for a, b in find_similar_pairs(rows)
    )


def test_drop_near_duplicates_keeps_only_first_row_per_group(spark):
    text = " ".join(random_words(random.Random(8), 40))
    rows = [(3, text), (2, f"{text} more"), (2, f"{text} more"), (None, text)]
    rows += [(5, "alone"), (6, ""), (7, ""), (8, None)]
    assert row_multiset(drop_near_duplicates(documents(spark, rows))) == Counter(
        [rows[1], *rows[4:]]
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), 0)
