"""Check that every job with a reference SQL query returns the same rows as that query."""

from datetime import datetime
from pathlib import Path

import pytest

import smeltery
from smeltery.jobs import JOBS
from smeltery.sources.feeds import ALL_FEEDS
from tests.support.compare import as_rows, assert_same_rows, run_job_sql, without_suffix
from tests.support.tables import to_arrow_table, read_table

JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(smeltery.__file__).parent.rglob("*.sql")} & JOBS.keys()
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folder, name):
    result_df = JOBS[name](spark, folder)
    expected = run_job_sql(name, folder)
    assert_same_rows(result_df, expected)
    assert not expected or result_df.columns == list(expected[0])


def test_incremental_fact_matches_full_rebuild_and_labels_changes(spark, folder):
    def read_initial_rows(feed):
        rows = read_table(folder, f"raw_{feed.name}")
        return to_arrow_table(
            [row for row in rows if row["ingested_at"] < datetime(2024, 12, 1)],
            feed.schema,
        )

    def get_grain_key(row):
        return row["order_id"], row["order_date"], row["customer_name"]

    initial_load = {f"raw_{feed.name}": read_initial_rows(feed) for feed in ALL_FEEDS}
    before = {
        get_grain_key(row): without_suffix(row)
        for row in run_job_sql("gold_fact_sales", folder, **initial_load)
    }
    expected = run_job_sql("gold_fact_sales", folder)
    for row in expected:
        old = before.get(get_grain_key(row))
        row["change_kind"] = (
            "inserted"
            if old is None
            else "unchanged" if old == without_suffix(row) else "updated"
        )
    assert_same_rows(JOBS["gold_fact_incremental"](spark, folder), expected)


def test_generated_ids_are_unique_and_deterministic(spark, odd_folder):
    def collect_generated_ids():
        rows = as_rows(JOBS["transactions_keep_missing_ids"](spark, odd_folder))
        return sorted(
            row["transaction_id"] for row in rows if row["id_origin"] != "given"
        )

    first_run_ids = collect_generated_ids()
    assert len(first_run_ids) == len(set(first_run_ids)) > 10
    assert collect_generated_ids() == first_run_ids
