"""Tests for job idempotency and recovery from interrupted runs."""

import random
from pathlib import Path

import pytest

from smeltery.jobs import JOBS
from smeltery.plans.bronze.loading import bronze_table, load_csv_feed, load_lines
from smeltery.plans.bronze.strict_load import StrictLoadError
from smeltery.plans.gold.incremental import IncrementalFact
from smeltery.plans.silver.upserts import MergedSilver
from smeltery.sources.csv_lines import parse_csv
from smeltery.sources.feeds import (
    ALL_FEEDS,
    CSV_FEEDS,
    ORDERS_A,
    PRODUCTS,
    TRANSACTIONS,
)
from smeltery.sources.raw import make_raw_feed_reader
from smeltery.sources.stage import CSV, get_staged_files
from smeltery.storage.load_table import FILES, REJECTS, ROWS, LoadTable
from tests.support import brute_force
from tests.support.compare import as_rows, assert_same_rows, run_job_sql
from tests.support.faults import stopping_at
from tests.support.tables import append_to_tables, read_table, write_tables


@pytest.mark.parametrize(
    ("job", "table", "skip"),
    [
        ("load_idempotent", "orders_a", 1),
        ("bronze_load_all", "payments", 0),
        ("drop_header_rows", "customers_c", 1),
        ("all_formats_to_star_schema", "transactions_json", 0),
        ("warehouse_full_refresh", "orders", 0),
        ("files_to_star_schema", "fact_sales", 0),
        ("silver_customers_upsert", "customers_merged", 1),
        ("silver_transactions_upsert", "transactions_merged", 1),
    ],
)
def test_restart_and_rerun_match_clean_run(
    spark, odd_folder, warehouse, job, table, skip
):
    expected = as_rows(JOBS[job](spark, odd_folder))
    with stopping_at(table, skip):
        JOBS[job](spark, odd_folder, warehouse.root)
    for _ in range(2):
        assert_same_rows(JOBS[job](spark, odd_folder, warehouse.root), expected)


@pytest.mark.parametrize("table", ["orders_merged", "fact_sales_merged"])
def test_restart_completes_interrupted_fact_update(spark, odd_folder, warehouse, table):
    job = JOBS["gold_fact_incremental"]
    with stopping_at(table, skip=1):
        job(spark, odd_folder, warehouse.root)
    assert_same_rows(job(spark, odd_folder, warehouse.root), job(spark, odd_folder))


def test_merges_match_full_rebuild_regardless_of_batching_and_order(
    spark, odd_folder, warehouse, tmp_path
):
    rng = random.Random(0)
    tables = {
        f"raw_{feed.name}": read_table(odd_folder, f"raw_{feed.name}")
        for feed in ALL_FEEDS
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    fact = IncrementalFact(warehouse)
    # Keep the later batches small so that most stored rows are not recomputed.
    for index, batch in enumerate(
        [slice(12, None), slice(4, 12), slice(1, 4), slice(0, 1)]
    ):
        batch_dir = write_tables(
            tmp_path / f"part{index}",
            **{name: rows[batch] for name, rows in shuffled.items()},
        )
        fact.apply(make_raw_feed_reader(spark, batch_dir))
    assert_same_rows(fact.read(), run_job_sql("gold_fact_sales", odd_folder))
    for name in ("customers", "transactions"):
        assert_same_rows(
            MergedSilver(warehouse).table(name),
            run_job_sql(f"silver_{name}", odd_folder),
        )

    written_count = fact.table.written_rows().count()
    fact.apply(make_raw_feed_reader(spark, str(tmp_path / "part0")))
    assert fact.table.written_rows().count() == written_count


def test_repeated_append_is_noop_and_reload_overwrites(spark, odd_folder, warehouse):
    for job, expected_writes in (("customers_a", 1), ("orders_a", 2)):
        first, second = (
            as_rows(JOBS[f"bronze_{job}"](spark, odd_folder, warehouse.root))
            for _ in range(2)
        )
        assert_same_rows(second, first, ignore=["ingested_at"])
        assert (
            len(list(Path(warehouse.folder(f"bronze/{job}")).iterdir()))
            == expected_writes
        )


def test_xml_rescue_appends_only_files_skipped_by_regular_load(
    spark, odd_folder, warehouse
):
    loaded_count = JOBS["bronze_transactions"](
        spark, odd_folder, warehouse.root
    ).count()
    outcomes = as_rows(JOBS["bronze_xml_rescue"](spark, odd_folder, warehouse.root))
    assert_same_rows(outcomes, JOBS["bronze_xml_rescue"](spark, odd_folder))
    recovered = [row for row in outcomes if row["outcome"] == "recovered"]
    table = bronze_table(warehouse, TRANSACTIONS)
    assert_same_rows(
        table.read(after=1),
        recovered,
        ignore=["ingested_at", "outcome", "content", "context"],
    )
    assert recovered and table.read().count() == loaded_count + len(recovered)


def test_reload_discards_existing_rows(spark, folder):
    expected = brute_force.parse_feed_rows(read_table(folder, "landed_csv"), PRODUCTS)
    assert_same_rows(JOBS["reset_and_reload"](spark, folder), expected)


def test_compaction_preserves_rows_rejects_and_load_history(
    spark, odd_folder, warehouse, tmp_path
):
    bulk_table = load_csv_feed(
        get_staged_files(spark, odd_folder, CSV), ORDERS_A, warehouse
    )
    files = [
        file
        for file in read_table(odd_folder, "landed_csv")
        if brute_force.feed_of(file) is ORDERS_A
    ]
    table = LoadTable(
        spark, str(tmp_path / "table"), bulk_table.schemas, max_live_writes=2
    )
    for file in files:
        stage = get_staged_files(
            spark, append_to_tables(tmp_path / "stage", landed_csv=[file]), CSV
        )
        load_lines(stage, lambda new_files: parse_csv(new_files, ORDERS_A), table)
    assert len(table.live_writes()) == 2 < len(files)
    assert_same_rows(table.read(), brute_force.parse_feed_rows(files, ORDERS_A))
    for section in (ROWS, REJECTS, FILES):
        assert_same_rows(table.read(section), bulk_table.read(section))


@pytest.mark.parametrize(
    "job",
    [
        "silver_customers_upsert",
        "silver_transactions_upsert",
        "files_to_fact_incremental",
    ],
)
def test_incremental_run_merges_only_new_files(
    spark, odd_folder, warehouse, tmp_path, job
):
    raw = {
        f"raw_{feed.name}": read_table(odd_folder, f"raw_{feed.name}")
        for feed in ALL_FEEDS
    }
    landed = {
        name: read_table(odd_folder, name) for name in ("landed_xml", "landed_csv")
    }
    first_input = write_tables(
        tmp_path / "first",
        **raw,
        **{name: files[::2] for name, files in landed.items()},
    )
    JOBS[job](spark, first_input, warehouse.root)

    # Corrupt the existing Bronze rows and omit the raw tables so that rereading either fails.
    for data_file in Path(warehouse.root, "bronze").glob("*/*/section=rows/*.parquet"):
        data_file.write_text("made unreadable by the test")
    second_input = append_to_tables(tmp_path / "second", **landed)
    rebuilt_df = JOBS[
        "files_to_star_schema" if job == "files_to_fact_incremental" else job
    ](spark, odd_folder)
    assert_same_rows(JOBS[job](spark, second_input, warehouse.root), rebuilt_df)

    written_paths = set(Path(warehouse.root).glob("*/*/*"))
    JOBS[job](spark, second_input, warehouse.root)
    assert set(Path(warehouse.root).glob("*/*/*")) == written_paths


def test_strict_load_accounts_for_every_line(spark, odd_folder, warehouse):
    rejected_count = JOBS["load_continue_on_error"](
        spark, odd_folder, warehouse.root
    ).count()
    accepted_count = sum(
        bronze_table(warehouse, feed).read().count() for feed in CSV_FEEDS
    )
    files = filter(brute_force.feed_of, read_table(odd_folder, "landed_csv"))
    assert accepted_count + rejected_count == sum(
        len(brute_force.parse_csv_lines(file)) for file in files
    )


def test_abort_mode_commits_only_when_all_lines_are_valid(spark, warehouse, tmp_path):
    valid_file = {
        "file_name": "Orders.csv",
        "content": "header\nO1,C1,2024-01-01,Complete,Web\n",
    }
    invalid_file = {
        "file_name": "Payments.csv",
        "content": "header\n\nP1,O1,Card,n/a,USD,Settled\n",
    }
    load = JOBS["load_continue_on_error"]
    with pytest.raises(StrictLoadError, match="bad_number in Payments.csv, line 3"):
        load(
            spark,
            write_tables(tmp_path / "bad", landed_csv=[valid_file, invalid_file]),
            warehouse.root,
            "abort",
        )
    assert not Path(warehouse.root).exists()
    load(
        spark,
        write_tables(tmp_path / "good", landed_csv=[valid_file]),
        warehouse.root,
        "abort",
    )
    assert bronze_table(warehouse, ORDERS_A).read().count() == 1
