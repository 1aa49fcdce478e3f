"""Tests for behaviour at cluster scale: physical plans, hot key salting and task retries."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.readwriter import DataFrameWriter

from smeltery.jobs import JOBS
from smeltery.operators.skew import MIN_SPLIT_SETTING
from smeltery.plans.gold.refresh import refresh_star_schema
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS
from smeltery.sources.raw import make_raw_feed_reader
from smeltery.sources.stage import CSV, get_staged_files
from tests.support.compare import assert_same_rows, run_job_sql, values
from tests.support.tables import append_to_tables


@pytest.fixture
def plans_of(spark, odd_folder, capsys):
    """Provide a job runner that returns the result and the physical plans for that result and every write."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    def run_job(job):
        with patch.object(DataFrameWriter, "parquet", explain_and_write):
            result_df = JOBS[job](spark, odd_folder)
        result_df.explain()
        return result_df, capsys.readouterr().out

    return run_job


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs: disable automatic broadcast joins and treat keys with a few dozen rows as hot."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
            MIN_SPLIT_SETTING: "1",
        }
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("gold_fact_sales", "gold_fact_sales"),
        ("gold_fact_incremental", "gold_fact_sales"),
        ("negative_amount_review", "negative_amount_review"),
        ("placeholder_suggestions", "placeholder_suggestions"),
        ("customer_identity_groups", "customer_identity_groups"),
    ],
)
def test_joins_are_salted_not_broadcast_and_match_reference_sql(
    plans_of, as_if_large, odd_folder, job, sql
):
    result_df, plans = plans_of(job)
    assert "_salt" in plans and not re.search("Broadcast|CartesianProduct", plans)
    assert_same_rows(result_df, run_job_sql(sql, odd_folder), ignore=["change_kind"])


def test_grain_dedup_and_order_lookups_share_one_sales_shuffle(plans_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (fact_plan,) = [
        plan
        for plan in plans_of("gold_fact_sales")[1].split("== Physical Plan ==")
        if "LeftOuter" in plan
    ]
    shuffles = Counter(
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", fact_plan)
    )
    # For each join key, expect one shuffle of the sales plus one per lookup table.
    assert shuffles == {"order_id": 3, "customer_id": 2, "sku": 2}


def test_hot_order_id_is_never_shuffled_without_salt(plans_of, as_if_large, odd_folder):
    hot_keys = {
        "customer_id": {},
        "order_id": {TRANSACTION_PLACEHOLDERS["order_id"]: 4},
        "sku": {},
    }
    with patch.object(Silver, "hot_keys", return_value=hot_keys):
        result_df, plans = plans_of("gold_fact_sales")
    assert "_salt" in plans and "REPARTITION_BY_COL" not in plans
    assert_same_rows(result_df, run_job_sql("gold_fact_sales", odd_folder))


def test_skips_hot_key_detection_when_every_lookup_is_broadcast(plans_of, configure):
    configure({MIN_SPLIT_SETTING: "1"})
    with patch("smeltery.operators.skew.frequent_values") as mock_frequent_values:
        plans = plans_of("gold_fact_sales")[1]
    assert not mock_frequent_values.called and plans.count("BroadcastHashJoin") == 4


@pytest.mark.parametrize(
    "job", ["bronze_payments", "load_json", "load_csv_dialects", "silver_orders"]
)
def test_line_based_loads_and_filters_avoid_shuffles_and_python_udfs(plans_of, job):
    assert not re.search("Exchange|Python|Arrow", plans_of(job)[1])


def test_each_xml_file_is_validated_once_and_flattened_once_without_shuffle(plans_of):
    plans = plans_of("silver_xml_flatten")[1]
    assert re.findall("Exchange|ArrowEvalPython|BatchEvalPython|MapInArrow", plans) == [
        "ArrowEvalPython",
        "MapInArrow",
    ]


@pytest.mark.parametrize("job", ["dedup_transactions", "dedup_customers"])
def test_partial_dedup_runs_before_the_only_shuffle(plans_of, job):
    _, map_side_plan = plans_of(job)[1].split("Exchange")
    assert re.match(r".*\n.*WindowGroupLimit .* Partial", map_side_plan)


def test_reports_scan_only_required_tables_and_columns(plans_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plans_of("sales_by_segment")[1]
    assert dict(
        re.findall(r"FileScan .*/(raw_\w+)\.parquet.*PushedFilters: \[(.*?)\]", plan)
    ) == {
        "raw_transactions": "IsNotNull(trans_id)",
        "raw_customers_a": "IsNotNull(customer_id)",
        "raw_customers_c": "IsNotNull(customer_id)",
    }
    assert (
        "ReadSchema: struct<order_date:string,ingested_at:timestamp_ntz>"
        in plans_of("load_lag_report")[1]
    )


def test_staged_csv_content_is_scanned_once_for_all_feeds(plans_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        len(
            re.findall(
                r"FileScan .*/landed_csv\.parquet", plans_of("bronze_load_all")[1]
            )
        )
        == 1
    )


def test_revenue_bridge_scans_and_deduplicates_once(plans_of):
    plan = plans_of("revenue_bridge")[1]
    assert (
        plan.count("FileScan")
        == plan.count("Exchange hashpartitioning(transaction_id")
        == 1
    )


def test_incremental_update_pushes_key_filters_into_every_base_table_scan(
    plans_of, as_if_large, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = plans_of("gold_fact_incremental")[1].split("== Physical Plan ==")[:-1]
    base_scan_pattern = (
        r"FileScan .*/(\w+)_merged/00000001-00000001.*PushedFilters: \[(.*)"
    )
    scans = [re.findall(base_scan_pattern, plan) for plan in plans]
    (stale_keys_plan_index,) = [
        index
        for index, plan in enumerate(plans)
        if "reference" in plan and "LeftSemi" in plan
    ]
    assert [table for table, _ in scans[stale_keys_plan_index]] == ["fact_sales"]
    initial_fact_scans, *update_scans = filter(None, scans)
    assert len(update_scans) >= 8 and all(
        "GreaterThanOrEqual" in filters for plan in update_scans for _, filters in plan
    )


def test_selecting_new_files_reads_only_bundles_containing_them(spark, tmp_path):
    for name in ("old.csv", "new.csv"):
        stage = append_to_tables(
            tmp_path, landed_csv=[{"file_name": name, "content": name}]
        )
    new_files = get_staged_files(spark, stage, CSV).without(
        spark.sql("SELECT 'old.csv' AS file_name")
    )
    (tmp_path / "landed_csv.parquet" / "part-0.parquet").write_text(
        "made unreadable by the test"
    )
    assert values(new_files.whole(), "content") == [("new.csv",)]


def test_task_retries_produce_identical_rows_and_generated_ids(
    spark, odd_folder, warehouse
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    def read_flaky_feed(feed):
        df = make_raw_feed_reader(spark, odd_folder)(feed)
        return df.mapInArrow(fail_first_attempt, df.schema)

    refresh_star_schema(read_flaky_feed, warehouse)
    retried_df = warehouse.table("gold/fact_sales").read()
    baseline_df = JOBS["gold_fact_sales"](spark, odd_folder)
    assert sorted(map(repr, retried_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )
