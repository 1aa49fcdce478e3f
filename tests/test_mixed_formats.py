"""Tests for multi-format jobs, using brute-force parser output as input to the downstream reference SQL."""

import pytest

from smeltery.jobs import JOBS
from smeltery.sources.feeds import CSV_FEEDS, CUSTOMERS_C, LINEAGE_SCHEMA
from smeltery.sources.records import RECORD_SCHEMA
from tests.support import brute_force
from tests.support.compare import as_rows, assert_same_rows, run_job_sql, values
from tests.support.tables import to_arrow_table, read_table, write_tables


@pytest.fixture
def stage(folder):
    return {
        kind: read_table(folder, f"landed_{kind}") for kind in ("xml", "csv", "json")
    }


def make_records_table(**rows_by_format):
    rows = [
        {**row, "source_format": name}
        for name, rows in rows_by_format.items()
        for row in rows
    ]
    return to_arrow_table(
        rows, f"{RECORD_SCHEMA}, {LINEAGE_SCHEMA}, source_format string"
    )


def test_bronze_load_all_reports_row_counts_per_file(spark, folder, stage):
    outcomes = [
        ("transactions", file, [bool(brute_force.usable_text(file))])
        for file in stage["xml"]
    ]
    for file in filter(brute_force.feed_of, stage["csv"]):
        outcomes.append(
            (
                brute_force.feed_of(file).name,
                file,
                [bool(line[2]) for line in brute_force.parse_csv_lines(file)],
            )
        )
    expected = [
        {
            "feed": feed,
            "file_name": file["file_name"],
            "rows_loaded": sum(valid),
            "rows_rejected": valid.count(False),
        }
        for feed, file, valid in outcomes
    ]
    assert_same_rows(JOBS["bronze_load_all"](spark, folder), expected)


def test_malformed_files_are_reported_and_quarantined_intact(
    spark, folder, stage, warehouse
):
    candidates = [
        ("xml", file, None)
        for file in stage["xml"]
        if not brute_force.usable_text(file)
    ]
    for file in stage["csv"]:
        candidates.append(
            (
                "csv",
                file,
                [
                    line_no
                    for line_no, _, fields in brute_force.parse_csv_lines(file)
                    if not fields
                ],
            )
        )
    for file in stage["json"]:
        lines = brute_force.lines(file["content"])
        candidates.append(
            (
                "json",
                file,
                [
                    line_no
                    for line_no, line in lines
                    if brute_force.parse_json_object(line) is None
                ],
            )
        )
    expected = [
        {
            **file,
            "file_kind": kind,
            "bad_lines": lines and len(lines),
            "first_bad_line": lines and min(lines),
        }
        for kind, file, lines in candidates
        if lines != []
    ]
    assert_same_rows(
        JOBS["quarantine_bad_files"](spark, folder, warehouse.root),
        expected,
        ignore=["content"],
    )
    assert_same_rows(
        warehouse.table("quarantine/files").read(),
        expected,
        ignore=["bad_lines", "first_bad_line"],
    )


def test_files_to_star_schema_matches_reference_sql(spark, folder, stage):
    inputs = {
        f"raw_{f.name}": to_arrow_table(
            brute_force.parse_feed_rows(stage["csv"], f), f.schema
        )
        for f in CSV_FEEDS
    }
    inputs["sales_records"] = make_records_table(
        xml=brute_force.parse_flat_xml_rows(stage["xml"])
    )
    assert_same_rows(
        JOBS["files_to_star_schema"](spark, folder),
        run_job_sql("gold_fact_sales", folder, **inputs),
    )


def test_sales_are_deduplicated_across_xml_and_json(spark, folder, stage):
    records = make_records_table(
        xml=brute_force.parse_xml_record_rows(stage["xml"]),
        json=brute_force.parse_json_rows(stage["json"]),
    )
    expected = run_job_sql("transactions_with_format", folder, sales_records=records)
    assert_same_rows(JOBS["transactions_all_formats"](spark, folder), expected)


def test_transaction_upsert_matches_full_refresh(spark, folder, stage):
    records = make_records_table(
        any=run_job_sql("sales_records", folder)
        + brute_force.parse_xml_record_rows(stage["xml"])
    )
    expected = run_job_sql("silver_transactions", folder, sales_records=records)
    assert_same_rows(JOBS["silver_transactions_upsert"](spark, folder), expected)


def test_star_schema_includes_all_source_formats(spark, folder, stage):
    rows_by_feed = {
        feed: brute_force.parse_feed_rows(stage["csv"], feed) for feed in CSV_FEEDS
    }
    rows_by_feed[CUSTOMERS_C] += as_rows(JOBS["load_csv_dialects"](spark, folder))
    inputs = {
        f"raw_{feed.name}": to_arrow_table(rows_by_feed[feed], feed.schema)
        for feed in CSV_FEEDS
    }
    records = make_records_table(
        xml=brute_force.parse_xml_record_rows(stage["xml"]),
        json=brute_force.parse_json_rows(stage["json"]),
    )
    expected = run_job_sql(
        "fact_of_all_formats", folder, sales_records=records, **inputs
    )
    fact = JOBS["all_formats_to_star_schema"](spark, folder)
    assert_same_rows(fact, expected)
    assert not expected or fact.columns == list(expected[0])


def test_json_sales_join_dialect_customers_and_optionally_keep_missing_ids(
    spark, tmp_path
):
    sales = '{"TransactionID": "T1", "Order": {"Customer": {"CustomerID": "C1"}}}\n{"Payment": {"Amount": 5}}\n{}'
    stage = write_tables(
        tmp_path,
        landed_json=[{"file_name": "sales.json", "content": sales}],
        landed_dialects=[
            {
                "file_name": "c.dat",
                "field_sep": ";",
                "content": b"header\nC1;Ana;;VIP;true",
            }
        ],
    )
    for keep_missing_ids, expected in (
        (False, [("given", "VIP")]),
        (True, [("absent", None), ("given", "VIP")]),
    ):
        fact = JOBS["all_formats_to_star_schema"](
            spark, stage, keep_missing_ids=keep_missing_ids
        )
        assert values(fact, "id_origin", "loyalty_tier") == expected
