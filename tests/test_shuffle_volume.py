"""Tests for the shuffle volume of warehouse jobs with automatic broadcast joins disabled."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from smeltery.jobs import JOBS
from smeltery.operators.membership import bloom_filter_predicate
from smeltery.operators.skew import MIN_SPLIT_SETTING
from smeltery.plans.gold.facts import fact_sales
from smeltery.plans.silver.layer import StoredSilver
from smeltery.sources.raw import make_raw_feed_reader
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows, run_job_sql
from tests.support.tables import write_tables


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def sale(number, **fields):
    ids = {
        "trans_id": f"T{number}",
        "order_id": f"O{number}",
        "customer_id": f"C{number}",
        "sku": f"S{number}",
    }
    return (
        ids
        | {"full_name": f"Name {number}", "order_date": "2024-01-01", "amount": "5"}
        | fields
    )


@pytest.mark.parametrize(("max_words", "most_passing"), [(2**20, 5200), (16, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr("smeltery.operators.membership.MAX_WORDS", max_words)
    df = spark.range(50_000).withColumn(
        "key", when(col("id") > 0, col("id").cast("string"))
    )
    filtered_df = df.filter(bloom_filter_predicate(df.filter("id % 10 = 0"), "key"))
    assert (
        filtered_df.filter("id % 10 = 0").count() == 5000
        and filtered_df.filter("id % 10 < 2").count() <= most_passing
    )


def test_sparse_key_lookup_avoids_full_table_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", "id")
    table.upsert(spark.range(20_000))
    matched_df = table.rows_for(spark.range(0, 20_000, 100))
    assert matched_df.count() == 200 and sum(get_shuffle_row_counts(matched_df)) < 500


def test_change_detection_shuffles_only_changed_orders(spark, tmp_path):
    late_sales = [
        sale(n, order_id=f"new{n}", ingested_at=datetime(2024, 12, 5))
        for n in range(0, 2000, 200)
    ]
    folder = write_tables(
        tmp_path, raw_transactions=[*map(sale, range(2000)), *late_sales]
    )
    labelled_df = JOBS["gold_fact_incremental"](spark, folder)
    assert sum(get_shuffle_row_counts(labelled_df)) < 200
    rebuilt = run_job_sql("gold_fact_sales", folder)
    expected = [
        row | {"change_kind": "inserted" if "new" in row["order_id"] else "unchanged"}
        for row in rebuilt
    ]
    assert_same_rows(labelled_df, expected)


@pytest.mark.parametrize(("n_names", "thinned_first"), [(1000, False), (1, True)])
def test_skewed_order_adds_shuffle_only_when_grain_key_is_skewed(
    spark, configure, warehouse, tmp_path, capsys, n_names, thinned_first
):
    configure({MIN_SPLIT_SETTING: "100"})
    sales = [
        sale(n, order_id="hot", full_name=f"Name {n % n_names}") for n in range(2000)
    ]
    orders = [{"order_id": "hot", "channel": "Web"}]
    folder = write_tables(tmp_path / "raw", raw_transactions=sales, raw_orders_a=orders)
    fact_df = fact_sales(
        StoredSilver(warehouse).refresh(make_raw_feed_reader(spark, folder))
    )
    fact_df.explain()
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", capsys.readouterr().out)
    )
    # Both lookups are deduplicated by order ID, then joined to the sales on order ID and salt.
    assert (
        shuffle_keys.count("order_id") == 2
        and shuffle_keys.count("order_id, _salt") == 3
    )
    assert ("order_id, order_date, full_name" in shuffle_keys) == thinned_first
    assert_same_rows(fact_df, run_job_sql("gold_fact_sales", folder))


@pytest.fixture
def shuffles_by_table():
    """Map each overwritten table to the `get_shuffle_row_counts` result for its latest write."""
    original_store = Warehouse.store
    counts_by_table = {}

    def store_with_metrics(warehouse, name, df, *args):
        counts_by_table[name] = get_shuffle_row_counts(df)
        return original_store(warehouse, name, df, *args)

    with patch.object(Warehouse, "store", store_with_metrics):
        yield counts_by_table


@pytest.mark.parametrize(("n_copies", "shuffles"), [(10, [1010]), (1000, [1000, 1000])])
def test_transactions_are_deduplicated_and_sorted_in_one_shuffle_unless_skewed(
    spark, configure, warehouse, tmp_path, shuffles_by_table, n_copies, shuffles
):
    configure({MIN_SPLIT_SETTING: "20"})
    folder = write_tables(
        tmp_path / "raw",
        raw_transactions=[*map(sale, range(1000)), *[sale(7)] * n_copies],
    )
    stored_df = JOBS["silver_transactions"](spark, folder, warehouse.root)
    assert shuffles_by_table["silver/transactions"] == shuffles
    assert_same_rows(stored_df, run_job_sql("silver_transactions", folder))
    files = sorted(Path(warehouse.folder("silver/transactions")).glob("*/*.parquet"))
    ids = [
        value
        for file in files
        for value in pq.read_table(file)["transaction_id"].to_pylist()
    ]
    assert ids == sorted(f"T{n}" for n in range(1000))


def test_withdrawal_recomputes_and_compares_only_affected_orders(
    spark, tmp_path, shuffles_by_table
):
    bad_load_metadata = {"file_name": "bad", "ingested_at": datetime(2024, 10, 5)}
    retained = {
        "raw_transactions": list(map(sale, range(2000))),
        "raw_customers_c": [{"customer_id": "C2", "is_active": "true"}],
    }
    withdrawn = {
        "raw_transactions": sale(1, order_id="moved"),
        "raw_customers_c": {"customer_id": "C2", "is_active": "false"},
        "raw_products": {"sku": "S3", "category": "Tools", "is_active": "true"},
        "raw_orders_a": {"order_id": "O4", "channel": "Web"},
        "raw_payments": {"payment_id": "P5", "order_id": "O5", "status": "Settled"},
    }
    tables = {
        name: [*retained.get(name, []), row | bad_load_metadata]
        for name, row in withdrawn.items()
    }
    labelled_df = JOBS["withdraw_loads"](
        spark, write_tables(tmp_path / "all", **tables)
    )
    assert (
        sum(shuffles_by_table["gold/fact_sales"]) < 100
        and sum(get_shuffle_row_counts(labelled_df)) < 100
    )
    changes = dict(
        labelled_df.filter("change_kind <> 'unchanged'")
        .select("order_id", "change_kind")
        .collect()
    )
    assert changes == {"moved": "deleted", "O1": "inserted"} | dict.fromkeys(
        ["O2", "O3", "O4", "O5"], "updated"
    )
    expected = run_job_sql(
        "gold_fact_sales", write_tables(tmp_path / "good", **retained)
    )
    assert_same_rows(
        labelled_df.filter("change_kind <> 'deleted'"), expected, ignore=["change_kind"]
    )


def test_withdrawal_rebuilds_fact_table_written_by_another_job(
    spark, warehouse, tmp_path
):
    folder = write_tables(
        tmp_path / "raw", raw_transactions=[sale(1), sale(2, file_name="bad")]
    )
    JOBS["withdraw_loads"](spark, folder, warehouse.root, names=[])
    warehouse.store(
        "gold/fact_sales",
        warehouse.table("gold/fact_sales").read().withColumn("amount", lit(0.0)),
    )
    JOBS["withdraw_loads"](spark, folder, warehouse.root, names=["bad"])
    assert warehouse.table("gold/fact_sales").read().select(
        "order_id", "amount"
    ).collect() == [("O1", 5.0)]
