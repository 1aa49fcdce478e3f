"""Tests for jobs and SQL views on a warehouse populated by earlier jobs."""

import pytest

from smeltery.catalog import register_views
from smeltery.jobs import JOBS
from smeltery.plans.bronze.loading import load_stage
from smeltery.plans.inputs import read_feed
from smeltery.sources.feeds import ALL_FEEDS
from tests.support.compare import as_rows, assert_same_rows, run_job_sql
from tests.support.tables import read_table, write_tables


@pytest.fixture(scope="module")
def root(spark, odd_folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    JOBS["files_to_star_schema"](spark, odd_folder, root)
    return root


@pytest.fixture(scope="module")
def bronze_as_raw_tables(spark, root, tmp_path_factory):
    tables = {
        f"raw_{feed.name}": as_rows(read_feed(spark, root, feed)) for feed in ALL_FEEDS
    }
    return write_tables(tmp_path_factory.mktemp("raw"), **tables)


@pytest.mark.parametrize(
    ("job", "layer"),
    [
        ("sales_cube", "gold"),
        ("sales_by_category_month", "gold"),
        ("orphan_keys", "silver"),
        ("payment_reconciliation", "silver"),
        ("revenue_bridge", "silver"),
        ("duplicate_counts", "bronze"),
        ("column_profile", "bronze"),
    ],
)
def test_report_reads_most_refined_applicable_layer(
    spark, root, bronze_as_raw_tables, job, layer
):
    report_df = JOBS[job](spark, root)
    assert report_df.inputFiles() and all(
        f"{root}/{layer}/" in path for path in report_df.inputFiles()
    )
    assert_same_rows(report_df, run_job_sql(job, bronze_as_raw_tables))


def test_fact_table_can_be_rebuilt_from_bronze_without_staged_files(
    spark, root, odd_folder
):
    rebuilt_df = JOBS["gold_fact_sales"](spark, root)
    original_df = JOBS["files_to_star_schema"](spark, odd_folder)
    assert_same_rows(rebuilt_df, original_df)
    assert sorted(rebuilt_df.select("transaction_id").collect()) == sorted(
        original_df.select("transaction_id").collect()
    )


def test_audits_include_documents_loaded_after_flat_table_was_written(
    spark, odd_folder, root, warehouse, tmp_path
):
    initial_input = write_tables(
        tmp_path / "early", landed_xml=read_table(odd_folder, "landed_xml")[:30]
    )
    JOBS["silver_xml_flatten"](spark, initial_input, warehouse.root)
    load_stage(odd_folder, warehouse)
    assert_same_rows(
        JOBS["revenue_bridge"](spark, warehouse.root),
        JOBS["revenue_bridge"](spark, root),
    )


def test_reports_read_incrementally_maintained_tables(
    spark, root, odd_folder, warehouse
):
    JOBS["files_to_fact_incremental"](spark, odd_folder, warehouse.root)
    report_df = JOBS["sales_cube"](spark, warehouse.root)
    assert all("/gold/" in path for path in report_df.inputFiles())
    assert_same_rows(report_df, JOBS["sales_cube"](spark, root))
    for job in ("payment_reconciliation", "revenue_bridge", "join_fanout_audit"):
        report_df = JOBS[job](spark, warehouse.root)
        assert all("/silver/" in path for path in report_df.inputFiles())
        assert_same_rows(report_df, JOBS[job](spark, root))


def test_views_match_job_output_for_each_table_type(spark, odd_folder, warehouse):
    jobs = {"silver_orders": "silver_orders", "bronze_transactions_json": "load_json"}
    jobs["silver_transactions_merged"] = "silver_transactions_upsert"
    outputs_by_view = {
        view: JOBS[job](spark, odd_folder, warehouse.root) for view, job in jobs.items()
    }
    assert {*jobs, "bronze_transactions_rejects", "bronze_transactions_files"} <= set(
        register_views(warehouse)
    )
    for view, expected_df in outputs_by_view.items():
        assert_same_rows(spark.table(view), expected_df, ignore=["row_key"])


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("bronze_transactions", "silver_xml_flatten"),
        ("bronze_load_all", "files_to_star_schema"),
        ("bronze_load_all", "load_continue_on_error"),
        ("load_continue_on_error", "bronze_load_all"),
    ],
)
def test_job_output_is_unaffected_by_previous_job(
    spark, odd_folder, warehouse, first, second
):
    JOBS[first](spark, odd_folder, warehouse.root)
    assert_same_rows(
        JOBS[second](spark, odd_folder, warehouse.root), JOBS[second](spark, odd_folder)
    )


def test_reports_include_sales_upserted_after_full_refresh(
    spark, odd_folder, warehouse
):
    JOBS["warehouse_full_refresh"](spark, odd_folder, warehouse.root)
    merged_df = JOBS["silver_transactions_upsert"](spark, odd_folder, warehouse.root)
    expected = run_job_sql(
        "amount_quality_report", odd_folder, silver_transactions=merged_df.toArrow()
    )
    assert_same_rows(JOBS["amount_quality_report"](spark, warehouse.root), expected)
    reported_count = sum(
        row.n_sales for row in JOBS["sales_by_channel"](spark, warehouse.root).collect()
    )
    assert (
        reported_count
        == merged_df.select("order_id", "order_date", "full_name").distinct().count()
    )
