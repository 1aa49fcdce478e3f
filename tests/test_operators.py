"""Tests for the DataFrame operators, with a focus on data skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, spark_partition_id, struct, when

from smeltery.operators.components import find_connected_groups
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.expand import ROWS_PER_BATCH, expand_documents
from smeltery.operators.relational import literal_rows
from smeltery.operators.skew import (
    MIN_SPLIT_SETTING,
    frequent_values,
    grid_join,
    plan_salt_counts,
    salted_join,
    with_group_totals,
)
from smeltery.operators.temporal import build_validity_periods
from tests.support.compare import assert_same_rows, values


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, a third with the key `hot` and a few with a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") > 9, (col("id") % 100).cast("string")
    )
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def fixed_partitions(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_deduplication_by_rank_and_by_order_keeps_same_row(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(60),
            datetime(2024, 1, rng.randint(1, 2)),
            *rng.choices(["a", "b", None], k=2),
        )
        for _ in range(300)
    ]
    df = literal_rows(spark, rows, "key int, at timestamp_ntz, x string, y string")
    preference = Preference("at", ("x", "y"))
    by_rank = (
        df.groupBy("key")
        .agg(min_by(struct("*"), preference.rank()).alias("best"))
        .select("best.*")
    )
    assert_same_rows(keep_first(df, ["key"], preference.order()), by_rank)


def test_sketch_merge_handles_empty_partitions(skewed, fixed_partitions):
    counts = frequent_values(skewed.repartition(200, "key"), ["key"])
    assert set(values(counts, "column_name", "total_rows")) == {("key", 3000)}
    assert values(counts, "key_value", "approx_rows") == values(
        skewed.groupBy("key").count(), "key", "count"
    )
    assert frequent_values(skewed.coalesce(1), ["key"]).count() == counts.count()


def test_only_keys_above_split_threshold_are_salted(skewed):
    assert plan_salt_counts(skewed, ["key"], rows_per_split=100) == {"key": {"hot": 10}}
    assert plan_salt_counts(skewed, ["key"]) == {"key": {}}


@pytest.mark.parametrize(
    ("tasks", "expected"),
    [(1, {}), (4, {"hot": 3}), (30, {"hot": 20}), (3000, {"hot": 40})],
)
def test_salt_counts_scale_with_shuffle_partitions(skewed, configure, tasks, expected):
    configure({MIN_SPLIT_SETTING: "25", "spark.sql.shuffle.partitions": str(tasks)})
    assert plan_salt_counts(skewed, ["key"]) == {"key": expected}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right = literal_rows(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("absent", 5)],
        "key string, value int",
    )
    salted = salted_join(
        skewed, right, key="key", how=how, splits={"hot": 10, "8": 3}, spread_by=["id"]
    )
    assert_same_rows(salted, skewed.join(right, "key", how))


def test_salting_distributes_hot_key_across_partitions(spark, skewed, fixed_partitions):
    right = literal_rows(spark, [("hot",)], "key string")
    joined = salted_join(
        skewed, right, key="key", how="inner", splits={"hot": 40}, spread_by=["id"]
    )
    rows_per_partition = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 1000 and max(rows_per_partition.values()) < 500


@pytest.mark.parametrize(("n_left", "n_right"), [(3000, 3), (3, 3000), (300, 300)])
def test_grid_join_distributes_output_when_either_side_is_skewed(
    skewed, n_left, n_right
):
    left = skewed.filter(col("id") < n_left)
    right = skewed.filter(col("id") < n_right).toDF("other", "key")
    joined = grid_join(left, right, "key", "id", "other", rows_per_split=10)
    assert_same_rows(joined, left.join(right, "key"))
    rows_per_partition = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_group_totals_are_added_to_every_row_without_partition_skew(
    skewed, fixed_partitions
):
    aggregations = {"size": (F.sum, lit(1)), "last": (F.max, col("id"))}
    result = with_group_totals(skewed.dropna(), ["key"], aggregations, spread_by=["id"])
    hot_key_rows = [
        row
        for row in result.withColumn("task", spark_partition_id()).collect()
        if row.key == "hot"
    ]
    assert Counter((row.size, row.last) for row in hot_key_rows) == {(1000, 2997): 1000}
    assert max(Counter(row.task for row in hot_key_rows).values()) < 500


def test_validity_periods_span_day_boundaries(spark):
    rng = random.Random(0)
    rows = [
        (
            key,
            datetime(2024, 1, 1) + timedelta(hours=hour),
            rng.choice(["a", "a", "a", "b", None]),
        )
        for key in range(20)
        for hour in sorted(rng.sample(range(240), 1 + 3 * key))
    ]
    period_starts = [
        next(run) for _, run in groupby(rows, key=lambda row: (row[0], row[2]))
    ]
    expected = [
        {
            "key": key,
            "valid_from": start,
            "valid_to": next_period[1] if next_period[0] == key else None,
            "tier": tier,
        }
        for (key, start, tier), next_period in zip(
            period_starts, [*period_starts[1:], (None,)]
        )
    ]
    df = literal_rows(spark, rows, "key int, at timestamp_ntz, tier string")
    assert_same_rows(build_validity_periods(df, ["key"], "at", ["tier"]), expected)


def test_connected_components_handle_long_chains_and_skewed_links(spark):
    chain = [
        (f"chain{node:04}", f"link{node + offset}")
        for node in range(1000)
        for offset in (0, 1)
    ]
    star = [(f"crowd{node:04}", "shared") for node in range(2000)] + [
        ("crowd0007", "side"),
        ("aside", "side"),
    ]
    isolated = [("alone", "own"), ("alone", "own")]
    edges = literal_rows(spark, chain + star + isolated, "node string, link string")
    components = find_connected_groups(edges, rows_per_split=200)
    assert Counter(values(components, "group_id", "group_size")) == {
        ("chain0000", 1000): 1000,
        ("aside", 2001): 2001,
    }


def test_expand_documents_handles_empty_and_multi_batch_output(spark):
    sizes = [0, 2 * ROWS_PER_BATCH + 1, 3]
    documents = literal_rows(
        spark, [(size, str(size)) for size in sizes], "size int, text string"
    ).coalesce(1)
    expanded = expand_documents(
        documents, "text", lambda data: zip(range(int(data))), "n int"
    )
    assert sorted(expanded.collect()) == sorted(
        (size, n) for size in sizes for n in range(size)
    )
