"""Tests for relative Lempel-Ziv substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import pytest

from smeltery.llm.reference_block import ReferenceBlock
from smeltery.llm.substring_dedup import dedup_substrings, duplicate_spans
from tests.llm.support import (
    row_multiset,
    documents,
    apply_random_edits,
    random_words,
    with_edge_case_rows,
)


def tokenize(text):
    return (text or "").encode().split()


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_covered_positions(words, is_duplicate, width):
    starts = [
        start
        for start, window in enumerate(windows(words, width))
        if is_duplicate(window)
    ]
    return {start + offset for start in starts for offset in range(width)}


def test_finds_window_spanning_greedy_factor_boundary():
    block = ReferenceBlock()
    block.add(1, list("xab"))
    block.add(2, list("abcd"))
    assert [factor[:2] for factor in block.factors(list("xabcd"), before=3)] == [
        (0, 3),
        (3, 5),
    ]
    assert list(block.duplicate_spans(list("xabcd"), before=3, min_words=4)) == [
        (1, 5, 2)
    ]
    assert list(block.duplicate_spans(list("xabcd"), before=2, min_words=4)) == []


def test_spans_cover_exactly_the_duplicate_windows():
    rng = random.Random(5)
    for _ in range(500):
        passages = [rng.choices("ab", k=rng.randrange(25)) for _ in range(4)]
        block, words, width, before = (
            ReferenceBlock(),
            rng.choices("aabbc", k=50),
            rng.randint(1, 7),
            rng.randrange(5),
        )
        for doc_id, passage in enumerate(passages):
            block.add(doc_id, passage)
        seen_windows = {
            window
            for passage in passages[:before]
            for window in windows(passage, width)
        }
        actual = {
            pos
            for start, end, _ in block.duplicate_spans(words, before, width)
            for pos in range(start, end)
        }
        assert actual == find_covered_positions(words, seen_windows.__contains__, width)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    passages = [random_words(rng, length) for length in (49, 50, 51, 120, 300)] + [
        ["la"] * 70,
        ["ti", "ta"] * 40,
    ]
    texts = []
    for _ in range(90):
        quotes = [
            apply_random_edits(
                rng, rng.choice(passages), rng.choice([0, 0, 2]), ["new", "New"]
            )
            for _ in range(2)
        ]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                quotes[0] + random_words(rng, rng.choice([0, 20])) + quotes[1]
            )
        )
    long_doc = random_words(rng, 9000)
    return with_edge_case_rows(
        [
            *texts,
            " ".join(long_doc),
            "  " + " ".join(apply_random_edits(rng, long_doc, 40, ["new"])) + "\n",
        ]
    )


@pytest.mark.parametrize(
    ("width", "words_per_block"), [(50, 50_000), (50, 200), (3, 5000)]
)
def test_matches_brute_force_window_index(spark, rows, width, words_per_block):
    first_doc_ids = {}
    for doc_id, text in sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    ):
        first_doc_ids.update(dict.fromkeys(windows(tokenize(text), width), doc_id))

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        removed = find_covered_positions(
            words,
            lambda window: doc_id is not None and first_doc_ids[window] < doc_id,
            width,
        )
        return (
            doc_id,
            tuple(word for pos, word in enumerate(words) if pos not in removed),
            len(words),
            len(removed),
        )

    result = dedup_substrings(documents(spark, rows), width, words_per_block).collect()
    actual = Counter(
        (row.doc_id, tuple(tokenize(row.text)), row.n_words, row.n_removed)
        for row in result
    )
    assert actual == Counter(build_expected_row(*row) for row in rows)


def test_spans_report_source_doc_and_dedup_preserves_whitespace(spark):
    docs_df = documents(spark, [(4, "a b c"), (7, " x\n\na  b c\ty\n"), (8, None)])
    assert row_multiset(duplicate_spans(docs_df, 3)) == {(7, 1, 4, 4): 1}
    assert row_multiset(dedup_substrings(docs_df, 3), "text") == Counter(
        [("a b c",), (" x\n\ny\n",), (None,)]
    )
