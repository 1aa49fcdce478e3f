"""Tests for bit-sliced top-k search against brute-force dot products."""

import math
import random
from collections import Counter

import pytest

from smeltery.llm.top_k import MAX_BLOCKS_PER_BAND, count_bands, quantise, top_k
from smeltery.operators.relational import literal_rows
from tests.llm.support import row_multiset


def make_quantised_vectors_df(spark, rows):
    return quantise(literal_rows(spark, rows, "vec_id long, embedding array<double>"))


def brute_force_top_k(rows, k):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in (vec_id for vec_id in quantised if vec_id % 5 == 0):
        scores = [
            (
                -sum(a * b for a, b in zip(quantised[query_id], quantised[vec_id])),
                vec_id,
            )
            for vec_id in quantised
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


@pytest.mark.parametrize("magnitude", [0.004, 1, 3e6])
def test_matches_brute_force(spark, magnitude):
    rng = random.Random(11)
    vectors = [
        [rng.uniform(-magnitude, magnitude) for _ in range(rng.choice([0, 3, 6, 6, 6]))]
        for _ in range(250)
    ]
    rows = list(enumerate(vectors + [vectors[5]] * 100 + [[0.0] * 6] * 10, start=-20))
    vectors_df = make_quantised_vectors_df(spark, rows)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        5,
        rows_per_block=100,
        queries_per_block=30,
    )
    assert row_multiset(result_df) == Counter(brute_force_top_k(rows, 5))


def test_multi_block_bands_match_brute_force(spark):
    rng = random.Random(12)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 256 for _ in range(rng.choice([0, 2, 4]))])
        for vec_id in range(180)
    ]
    vectors_df = make_quantised_vectors_df(spark, rows)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        5,
        rows_per_block=3,
        queries_per_block=1,
    )
    assert row_multiset(result_df) == Counter(brute_force_top_k(rows, 5))


def test_bands_are_full_on_large_input_and_maximise_parallelism_on_small_input():
    assert count_bands(
        1000 * MAX_BLOCKS_PER_BAND, 80 * MAX_BLOCKS_PER_BAND, n_tasks=200
    ) == (1000, 80)
    assert count_bands(10, 50, n_tasks=10) == (10, 4)
    assert count_bands(1, 1, n_tasks=200) == (1, 1)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (7, [1e300]),
        (None, [1.0]),
    ]
    vectors_df = make_quantised_vectors_df(
        spark,
        [(0, [1.0]), (1, [-1.0]), (1, [-2.0]), (2, [0.5]), (2, [0.5]), *invalid_rows],
    )
    result_df = top_k(vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5)
    assert row_multiset(result_df) == {
        (0, 1, 2, 256 * 128): 1,
        (0, 2, 1, -256 * 256): 1,
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_quantised_vectors_df(spark, rows).selectExpr(
        "*", "'clash' AS block", "'clash' AS score"
    )
    assert top_k(vectors_df, vectors_df, 5).count() == 0
