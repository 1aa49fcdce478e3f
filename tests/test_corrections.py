"""Tests for file withdrawals and Bronze row deletes, and their effect on downstream layers and the catalog."""

from pathlib import Path

import pytest

from smeltery.catalog import publish_views
from smeltery.jobs import JOBS
from smeltery.plans.publishing import MAIN_TABLES, count_published_rows
from smeltery.sources.feeds import ALL_FEEDS
from smeltery.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows, run_job_sql, without_suffix
from tests.support.faults import stopping_at
from tests.support.tables import (
    to_arrow_table,
    append_to_tables,
    read_table,
    write_tables,
)


def exclude_october(folder):
    remaining = {}
    for feed in ALL_FEEDS:
        rows = read_table(folder, f"raw_{feed.name}")
        excluded = {
            row["file_name"]
            for row in rows
            if f"{row['ingested_at']:%Y-%m}" == "2024-10"
        }
        remaining[f"raw_{feed.name}"] = to_arrow_table(
            [row for row in rows if row["file_name"] not in excluded], feed.schema
        )
    return remaining


def test_withdrawal_matches_rebuild_without_files_and_labels_changes(spark, folder):
    before, after = (
        {
            (row["order_id"], row["order_date"], row["customer_name"]): row
            for row in rows
        }
        for rows in (
            run_job_sql("gold_fact_sales", folder, **tables)
            for tables in ({}, exclude_october(folder))
        )
    )

    def classify_change(key):
        if key not in before or key not in after:
            return "deleted" if key in before else "inserted"
        return (
            "unchanged"
            if without_suffix(before[key]) == without_suffix(after[key])
            else "updated"
        )

    expected = [
        row | {"change_kind": classify_change(key)}
        for key, row in (before | after).items()
    ]
    assert_same_rows(JOBS["withdraw_loads"](spark, folder), expected)


def test_withdrawal_resumes_after_interruption_and_is_idempotent(
    spark, sample_folder, warehouse
):
    with stopping_at("bronze/payments", skip=1):
        JOBS["withdraw_loads"](spark, sample_folder, warehouse.root)
    JOBS["withdraw_loads"](spark, sample_folder, warehouse.root, names=[])
    for table in (
        "silver/payments",
        "silver/customers",
        "gold/dim_products",
        "gold/fact_sales",
    ):
        expected = run_job_sql(
            table.replace("/", "_"), sample_folder, **exclude_october(sample_folder)
        )
        assert_same_rows(warehouse.table(table).read(), expected)
    paths_before_rerun = set(Path(warehouse.root).glob("*/*/*"))
    JOBS["withdraw_loads"](spark, sample_folder, warehouse.root)
    assert set(Path(warehouse.root).glob("*/*/*")) == paths_before_rerun


def test_published_tables_reflect_loads_deletes_and_withdrawals(
    spark, odd_folder, warehouse, tmp_path
):
    landed = {
        name: read_table(odd_folder, name) for name in ("landed_xml", "landed_csv")
    }
    # A synthetic header row that parses as an active customer.
    landed["landed_csv"].append(
        {"file_name": "h_Customer.CSV", "content": "header\ncustomer_id,Ana,,VIP,true"}
    )
    withdrawn = [
        file["file_name"] for files in landed.values() for file in files[:-1:3]
    ]
    for batch in range(2):
        inbox = append_to_tables(
            tmp_path / "inbox",
            **{name: files[batch::2] for name, files in landed.items()},
        )
        JOBS["files_to_fact_incremental"](spark, inbox, warehouse.root)
    JOBS["drop_header_rows"](spark, inbox, warehouse.root)
    JOBS["withdraw_loads"](spark, inbox, warehouse.root, withdrawn)
    counts = JOBS["publish_warehouse_schemas"](spark, inbox, warehouse.root, "merged_")

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    remaining = {
        name: [file for file in files if file["file_name"] not in withdrawn]
        for name, files in landed.items()
    }
    stage = write_tables(tmp_path / "remaining", **remaining)
    for job in ("bronze_customers_c", "drop_header_rows", "files_to_star_schema"):
        JOBS[job](spark, stage, rebuilt.root)
    publish_views(rebuilt, "rebuilt_")
    for layer, name in MAIN_TABLES:
        assert_same_rows(
            spark.table(f"merged_{layer}.{name}"),
            spark.table(f"rebuilt_{layer}.{name}"),
        )
    assert_same_rows(counts, count_published_rows(spark, "rebuilt_"))


def test_publishing_empty_warehouse_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no table"):
        publish_views(warehouse)
