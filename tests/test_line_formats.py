"""Tests that compare the CSV and JSON jobs with brute-force reference parsers."""

import pytest

from smeltery.jobs import JOBS
from smeltery.sources.feeds import (
    CSV_FEEDS,
    CUSTOMERS_A,
    CUSTOMERS_C,
    ORDERS_A,
    PAYMENTS,
)
from tests.support import brute_force
from tests.support.compare import as_rows, assert_same_rows, run_job_sql
from tests.support.tables import to_arrow_table, read_table


@pytest.fixture
def csv_files(folder):
    return read_table(folder, "landed_csv")


@pytest.mark.parametrize("feed", CSV_FEEDS, ids=lambda feed: feed.name)
def test_feed_loads_columns_by_position_with_single_ingestion_timestamp(
    spark, folder, csv_files, feed
):
    rows = as_rows(JOBS[f"bronze_{feed.name}"](spark, folder))
    assert_same_rows(
        rows, brute_force.parse_feed_rows(csv_files, feed), ignore=["ingested_at"]
    )
    assert all(
        row["ingested_at"] and row["ingested_at"] == rows[0]["ingested_at"]
        for row in rows
    )


def test_streamed_payments_match_batch_load(spark, folder, csv_files):
    rows = as_rows(JOBS["stream_ingest"](spark, folder))
    assert_same_rows(
        rows, brute_force.parse_feed_rows(csv_files, PAYMENTS), ignore=["ingested_at"]
    )
    assert len({(row["file_name"], row["ingested_at"]) for row in rows}) == len(
        {row["file_name"] for row in rows}
    )


def test_any_csv_file_splits_into_numbered_fields(spark, folder, csv_files):
    expected = [
        {"file_name": file["file_name"], "line_no": line_no, "n_fields": len(fields)}
        | {
            f"field_{n}": text or None
            for n, text in zip(range(1, 8), fields + [""] * 7)
        }
        for file in csv_files
        for line_no, _, fields in brute_force.parse_csv_lines(file)
        if fields
    ]
    assert_same_rows(JOBS["load_csv"](spark, folder), expected)


def test_lineage_traces_every_data_line(spark, folder, csv_files):
    expected = [
        {
            "payment_id": fields and (fields[0] or None),
            "line_no": line_no,
            "section": "rows" if fields else "rejects",
        }
        | brute_force.get_lineage(file)
        for file in csv_files
        if brute_force.feed_of(file) is PAYMENTS
        for line_no, _, fields in brute_force.parse_csv_lines(file)
    ]
    assert_same_rows(JOBS["load_lineage"](spark, folder), expected)


def test_strict_load_returns_rejected_lines_with_first_failure_reason(
    spark, folder, csv_files
):
    def get_reject_reason(feed, fields):
        if fields is None or len(fields) != len(feed.fields):
            return "broken_quote" if fields is None else "field_count"
        raw_numbers = [fields[feed.fields.index(name)] for name in feed.numbers]
        return (
            "bad_number"
            if any(
                text.strip(" ") and brute_force.number(text) is None
                for text in raw_numbers
            )
            else None
        )

    expected = [
        {
            "feed": feed.name,
            "file_name": file["file_name"],
            "line_no": line_no,
            "line_text": line,
            "reason": reason,
        }
        for file in csv_files
        if (feed := brute_force.feed_of(file))
        for line_no, line, fields in brute_force.parse_csv_lines(file)
        if (reason := get_reject_reason(feed, fields))
    ]
    assert_same_rows(JOBS["load_continue_on_error"](spark, folder), expected)


def test_idempotent_load_appends_only_new_file_names(spark, folder, csv_files):
    existing_rows = read_table(folder, "raw_orders_a")
    loaded_names = {row["file_name"] for row in existing_rows}
    new_rows = brute_force.parse_feed_rows(
        [file for file in csv_files if file["file_name"] not in loaded_names], ORDERS_A
    )
    assert_same_rows(JOBS["load_idempotent"](spark, folder), existing_rows + new_rows)


def test_header_rows_are_deleted(spark, folder):
    columns = ("customer_id", "customer_name", "email")
    expected = [
        row
        for row in read_table(folder, "raw_customers_c")
        if all(row[name] != name for name in columns)
    ]
    assert_same_rows(JOBS["drop_header_rows"](spark, folder), expected)


def test_each_file_is_parsed_with_its_declared_dialect(spark, folder):
    expected = []
    for file in read_table(folder, "landed_dialects"):
        defaults = {"field_sep": ",", "quote_char": '"', "charset": "UTF-8"}
        separator, quote, charset = (
            defaults[name] if file[name] is None else file[name] for name in defaults
        )
        if (
            charset in ("UTF-8", "ISO-8859-1", "UTF-16LE")
            and len(separator) == len(quote) == 1
            and separator != quote
        ):
            decoded = {
                **file,
                "content": file["content"].decode(charset, errors="replace"),
            }
            expected += brute_force.parse_csv_rows(
                decoded, CUSTOMERS_C, separator, quote
            )
    assert_same_rows(JOBS["load_csv_dialects"](spark, folder), expected)


def test_only_complete_json_objects_load(spark, folder):
    assert_same_rows(
        JOBS["load_json"](spark, folder),
        brute_force.parse_json_rows(read_table(folder, "landed_json")),
    )


def test_customer_upsert_matches_full_refresh(spark, folder, csv_files):
    combined = {
        f"raw_{feed.name}": to_arrow_table(
            read_table(folder, f"raw_{feed.name}")
            + brute_force.parse_feed_rows(csv_files, feed),
            feed.schema,
        )
        for feed in (CUSTOMERS_A, CUSTOMERS_C)
    }
    assert_same_rows(
        JOBS["silver_customers_upsert"](spark, folder),
        run_job_sql("silver_customers", folder, **combined),
    )
