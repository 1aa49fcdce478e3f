"""Helpers for building synthetic test corpora and comparing results."""

import random
from collections import Counter

from smeltery.operators.relational import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "1 2 3",
    "\x00 \x1c\x85\xa0 İ ß 😀 日本語",
    "a" * 20_000,
]


def documents(spark, rows, n_partitions=3):
    return literal_rows(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def row_multiset(df, *columns):
    """Collect the rows into a Counter of tuples, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def random_words(rng, n_words, alphabet="abcdefghé"):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def apply_random_edits(rng, items, n_edits, replacements):
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randrange(len(items) + 1)
        items[pos : pos + rng.randint(0, 1)] = rng.choices(
            replacements, k=rng.randint(0, 1)
        )
    return items


def with_edge_case_rows(texts, seed=0):
    """Assign random IDs to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row, a duplicate ID and a null ID."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(seed).sample(range(-5, 3 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    return [*rows, rows[0], (ids[1], "another text under one id"), (None, texts[2])]
