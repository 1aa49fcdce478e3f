"""Tests for audit jobs, using small hand-written inputs that cover each verdict."""

from datetime import date, datetime

from smeltery.jobs import JOBS
from tests.support.compare import assert_same_rows, run_job_sql, values
from tests.support.tables import write_tables


def run_and_verify_job(spark, job, folder):
    rows = JOBS[job](spark, folder).toArrow().to_pylist()
    assert_same_rows(rows, run_job_sql(job, folder))
    return rows


def test_header_check_detects_schema_drift_and_misnamed_files(spark, tmp_path):
    headers = {
        "1_Order.csv": '﻿"Order_ID", customer_id,order_date,order_status\r\nO1',
        "2_Order.csv": "customer_id,order_id,order_date,order_status",
        "3_Order.csv": "order_id,buyer,order_date,order_status,note",
        "4_Order.csv": "order_id,customer_id,order_date,order_status,channel",
        "5_order.csv": "order_id,customer_id,order_date,order_status",
        "6_Stock.csv": "sku,on_hand",
        "7_Order.csv": "",
    }
    stage = write_tables(
        tmp_path,
        landed_csv=[
            {"file_name": name, "content": text} for name, text in headers.items()
        ],
    )
    rows = run_and_verify_job(spark, "csv_header_check", stage)
    assert [
        row[1:]
        for row in values(
            rows, "file_name", "verdict", "missing_fields", "unexpected_fields"
        )
    ] == [
        ("ok", "", ""),
        ("reordered", "", ""),
        ("changed", "customer_id", "buyer,note"),
        ("misnamed", "", "channel"),
        ("misnamed", None, None),
        ("unknown_feed", None, None),
        ("no_header", None, None),
    ]


def test_negative_amounts_are_classified_by_matching_amount_on_same_order(
    spark, tmp_path
):
    sales = [
        ("T1", "O1", "-5"),
        ("T2", "O1", "5"),
        ("T3", "O2", "-6"),
        ("T4", "O2", "6.001"),
        ("T5", "O3", "-7"),
    ]
    sales += [("T6", "O3", "-8"), ("T7", None, "-9"), ("T8", None, "9")]
    payments = [
        ("O1", -5.0, "Refunded"),
        ("O2", 6.0, "Settled"),
        ("O3", 7.0, "Settled"),
        ("O3", 8.0, "Failed"),
    ]
    folder = write_tables(
        tmp_path,
        raw_transactions=[
            dict(zip(("trans_id", "order_id", "amount"), row), currency="USD")
            for row in sales
        ],
        raw_payments=[
            dict(
                zip(("order_id", "amount", "status"), row),
                payment_id="P",
                currency="USD",
            )
            for row in payments
        ],
    )
    assert dict(
        values(
            run_and_verify_job(spark, "negative_amount_review", folder),
            "transaction_id",
            "explanation",
        )
    ) == {
        "T1": "refunded",
        "T3": "reverses_sale",
        "T5": "sign_error",
        "T6": "unexplained",
        "T7": "unexplained",
    }


def test_sale_corrections_exclude_reverted_changes_and_resends(spark, tmp_path):
    order_history = {
        "moved": ["O1", "O1", "O2"],
        "moved back": ["O1", "O2", "O1"],
        "resent": ["O1", " O1"],
    }
    versions = [
        {
            "trans_id": trans_id,
            "order_id": order_id,
            "order_date": "2024-01-01",
            "ingested_at": datetime(2024, month, 1),
        }
        for trans_id, order_ids in order_history.items()
        for month, order_id in enumerate(order_ids, 1)
    ]
    rows = run_and_verify_job(
        spark, "sale_corrections", write_tables(tmp_path, raw_transactions=versions)
    )
    columns = ("transaction_id", "n_copies", "first_order_id", "order_id", "order_date")
    assert values(rows, *columns) == [("moved", 3, "O1", "O2", date(2024, 1, 1))]


def test_tier_upgrade_does_not_reclassify_earlier_sales(spark, tmp_path):
    tiers_by_month = {2: "Regular", 4: None, 6: "VIP"}
    folder = write_tables(
        tmp_path,
        raw_customers_c=[
            {
                "customer_id": "C1",
                "segment": tier,
                "ingested_at": datetime(2024, month, 1, 12),
            }
            for month, tier in tiers_by_month.items()
        ],
        raw_transactions=[
            {
                "trans_id": f"T{month}",
                "customer_id": "C1",
                "order_date": f"{month}/1/2024",
            }
            for month in range(1, 8)
        ],
    )
    rows = run_and_verify_job(spark, "sales_by_segment_at_purchase", folder)
    assert dict(values(rows, "loyalty_tier", "n_sales")) == {
        None: 1,
        "Regular": 4,
        "VIP": 2,
    }
