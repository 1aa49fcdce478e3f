"""Check reports and audits against hand-computed results for a small shop dataset. All customers are fictional."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.jobs import JOBS
from tests.support.compare import as_rows, assert_same_rows, run_job_sql
from tests.support.tables import write_tables


def parse_rows(columns, *lines, **common_fields):
    """Parse pipe-delimited lines into rows. A dash means null, and `month` sets the ingestion month."""
    parsed = [
        dict(
            zip(
                columns.split(),
                (None if cell == "-" else cell for cell in line.split("|")),
            )
        )
        for line in lines
    ]
    return [
        {
            **row,
            **common_fields,
            "ingested_at": datetime(2024, int(row.get("month", 1)), 1),
        }
        for row in parsed
    ]


def cast_column_to_float(rows, column):
    return [{**row, column: float(row[column])} for row in rows]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    sales = parse_rows(
        "trans_id order_id order_date customer_id full_name sku unit_price amount",
        *["T1|O1|2024-01-10|C1|Ana|S1|10|10"] * 2,
        "T2|O1|2024-01-10|C1|Ana|S2|-4|5",
        "T3|O2|2024-02-10|C1|Ana|S1|10|20",
        "T4|O3|2024-04-10|C2|-|S1|13|-3",
        "T5|O4|2024-04-11|C9|Zoe|S9|1|7",
        "-|O5|2024-04-12|C2|Bo|S2|5|100",
        currency="USD",
        email="shop@post.test",
        description="goods",
    )
    products = parse_rows(
        "sku product_name unit_price is_active month",
        *(
            "S1|Kettle|10|true|1",
            "S1|Kettle|-12|true|2",
            "S2|Pan|5|TRUE|1",
            "S9|Pot|1|false|1",
        ),
        category="Kitchen",
        currency="USD",
    )
    payments = parse_rows(
        "payment_id order_id amount status",
        *(
            "P1|O1|15|Settled",
            "P2|O2|20|Failed",
            "P3|O2|8|Settled",
            "P4|O3|-2|Refunded",
            "P5|O7|1|Settled",
        ),
        "-|O4|7|Settled",
        currency="USD",
    )
    orders = [
        "O1|Pending|1",
        "O1|COMPLETE|2",
        "O1|Complete |3",
        "O2|Pending|1",
        "O2|Complete|3",
        "O3|Returned|4",
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_transactions=sales,
        raw_customers_a=parse_rows(
            "customer_id email loyalty_tier is_active", "C1|Ana@Post.test|VIP|true"
        ),
        raw_customers_c=parse_rows(
            "customer_id customer_name email is_active",
            "C2|Bo|bo|true",
            "C9|Zoe|z@x.test|false",
        ),
        raw_orders_a=parse_rows(
            "order_id order_status month", *orders, "--- END OF FILE ---|-|1"
        ),
        raw_products=cast_column_to_float(products, "unit_price"),
        raw_payments=cast_column_to_float(payments, "amount"),
    )


EXPECTED = {
    "revenue_bridge": [
        "USD|null_id|1|100.00",
        "USD|duplicate|1|10.00",
        "USD|same_order|1|5.00",
        "USD|in_fact|4|34.00",
    ],
    "payment_reconciliation": [
        "O1|USD|2|1|15.00|15.00|matched",
        "O2|USD|1|1|20.00|8.00|underpaid",
        "O3|USD|1|1|-3.00|-2.00|overpaid",
        "O4|USD|1|0|7.00|0.00|no_payment",
        "O7|USD|0|1|0.00|1.00|no_sale",
    ],
    "catalog_price_check": ["S1|USD|1|1|1|0", "S2|USD|1|0|0|0", "S9|USD|0|0|0|1"],
    "silver_drop_reasons": [
        *(
            "silver_customers|kept|2",
            "silver_customers|inactive|1",
            "silver_orders|kept|6",
        ),
        *(
            "silver_orders|control_row|1",
            "silver_products|kept|3",
            "silver_products|inactive|1",
        ),
        *(
            "silver_payments|kept|5",
            "silver_payments|null_key|1",
            "silver_transactions|kept|5",
        ),
        *("silver_transactions|duplicate|1", "silver_transactions|null_key|1"),
    ],
    "orphan_keys": [
        f"{orphan}|1|2024-01-01 00:00:00|2024-01-01 00:00:00"
        for orphan in ("customers|C9", "orders|O4", "products|S9", "payments|O4")
    ],
    "join_fanout_audit": [
        "orders|O1|2|3|4|3",
        "orders|O2|1|2|1|2",
        "products|S1|3|2|3|1",
        "payments|O2|1|2|1|2",
    ],
    "sales_by_category_month": [
        "Kitchen|USD|2024-01-01|1|10.00|-|10.00",
        "Kitchen|USD|2024-02-01|1|20.00|10.00|30.00",
        "Kitchen|USD|2024-04-01|1|-3.00|-|27.00",
        "-|USD|2024-04-01|1|7.00|-|7.00",
    ],
    "top_products_by_category": [
        "Kitchen|USD|1|S1|Kettle|3|27.00",
        "Kitchen|USD|2|S2|Pan|1|5.00",
    ],
    "customer_sales_summary": [
        "C1|USD|VIP|3|2|2|2024-01-10|2024-02-10|35.00",
        "C2|USD|-|1|1|1|2024-04-10|2024-04-10|-3.00",
        "C9|USD|-|1|1|1|2024-04-11|2024-04-11|7.00",
    ],
    "customer_cohort_retention": [
        "2024-01-01|0|1|1|1.0",
        "2024-01-01|1|1|1|1.0",
        "2024-04-01|0|2|2|1.0",
    ],
    "placeholder_suggestions": ["T4|O3|full_name|Bo"],
    "order_status_transitions": ["pending|complete|2|31|60"],
    "validate_email": [
        "CLIENT_A|C1|Ana@Post.test|ana@post.test",
        "CLIENT_C|C2|bo|-",
        "CLIENT_C|C9|z@x.test|z@x.test",
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, shop, job):
    result = as_rows(JOBS[job](spark, shop))
    lines = [
        "|".join("-" if cell is None else str(cell) for cell in row.values())
        for row in result
    ]
    assert sorted(lines) == sorted(EXPECTED[job])


def test_force_positive_applies_to_sale_and_product_prices_but_not_amounts(spark, shop):
    result_df = JOBS["force_positive"](spark, shop)
    assert (
        result_df.filter("unit_price < 0").isEmpty()
        and result_df.filter("amount < 0").count() == 1
    )
    assert result_df.filter("feed = 'products' AND unit_price = 12").count() == 1


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("silver_customers", "silver/customers", "full_name"),
        ("silver_transactions", "silver/transactions", "transaction_id"),
        ("sorted_output", "export/customers_by_name", "full_name"),
    ],
)
def test_output_is_globally_sorted_across_files(
    spark, configure, sample_folder, warehouse, job, table, column
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "1",
        }
    )
    assert_same_rows(
        JOBS[job](spark, sample_folder, warehouse.root), run_job_sql(job, sample_folder)
    )
    files = sorted(Path(warehouse.folder(table)).glob("*/*.parquet"))
    stored_values = [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]
    assert len(files) > 1 and stored_values == sorted(stored_values)
