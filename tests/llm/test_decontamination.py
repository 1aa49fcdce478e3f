"""Test decontamination with the positional index against a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from smeltery.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    decontaminate,
)
from smeltery.llm.positional_index import PositionalIndex
from smeltery.operators.relational import literal_rows
from tests.llm.support import row_multiset, documents, random_words, with_edge_case_rows


def items(spark, rows):
    return literal_rows(spark, rows, "item_id long, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = tokenize(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(matched_ids - {None}))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    passages = [random_words(rng, length) for length in (1, 3, 9, 10, 11, 30, 30)] + [
        ["la"] * 12,
        rng.choices("ab", k=25),
    ]
    texts = [
        " ".join(rng.choices("ab", k=400)),
        "la " * 3000,
        " ".join(random_words(rng, 30_000) + passages[3]),
    ]
    for _ in range(80):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 2]) : rng.choice([9, 12, 40])]
        separator = rng.choice([" ", ", ", "_\n"])
        text = separator.join(
            random_words(rng, rng.randrange(9))
            + excerpt
            + random_words(rng, rng.randrange(3))
        )
        texts.append(rng.choice([text, text.title()]))
    benchmark = [(i * 7, " ".join(words)) for i, words in enumerate(passages)]
    benchmark += [
        benchmark[4],
        (7, "日本語"),
        (100, None),
        (101, "?!"),
        (None, "x"),
        (102, benchmark[5][1]),
    ]
    return with_edge_case_rows(texts), benchmark


def test_contamination_matches_brute_force(spark, corpus):
    rows, benchmark = corpus
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=2000)
    report = row_multiset(
        measure_contamination(index, items(spark, benchmark)),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert report == Counter(
        (doc_id, *brute_force_contamination(text, benchmark, 10))
        for doc_id, text in rows
    )


def test_search_results_are_independent_of_block_size(spark, corpus):
    rows, benchmark = corpus
    index = PositionalIndex.build(documents(spark, rows))
    benchmark_df = items(spark, benchmark)
    assert row_multiset(
        index.search(benchmark_df, 10, block_bytes=400)
    ) == row_multiset(index.search(benchmark_df, 10))


def test_removes_contaminated_documents(spark, corpus):
    rows, benchmark = corpus
    clean_df = decontaminate(documents(spark, rows), items(spark, benchmark))
    assert row_multiset(clean_df) == Counter(
        row for row in rows if not brute_force_contamination(row[1], benchmark, 10)[1]
    )


def test_proximity_search_respects_word_order_and_document_boundaries(spark):
    texts = [
        "x a b c d",
        "a x b c y d z",
        "a x b y c z d",
        "d c b a",
        "x a b",
        "c d x",
        "a a b b c d",
    ]
    index = PositionalIndex.build(
        literal_rows(
            spark, list(enumerate(texts)), "doc_id long, text string"
        ).coalesce(1)
    )
    matches = find_benchmark_matches(index, items(spark, [(9, "A, b; c d.")]), slop=2)
    assert set(row_multiset(matches)) == {
        (0, 9, 1, 5, True),
        (1, 9, 0, 6, False),
        (6, 9, 1, 6, False),
    }


def test_empty_benchmark_produces_no_hits(spark):
    index = PositionalIndex.build(documents(spark, [(1, "a b")]))
    assert row_multiset(
        measure_contamination(index, items(spark, [])), "n_words", "n_hit", "item_ids"
    ) == {(2, 0, ()): 1}
