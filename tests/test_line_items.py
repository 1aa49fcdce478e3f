"""Tests for allocating each sale's amount across its line items."""

from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

from smeltery.jobs import JOBS
from smeltery.plans.reports.buying import compute_product_pair_lift
from smeltery.sources.feeds import LINEAGE_SCHEMA
from smeltery.sources.records import RECORD_SCHEMA
from tests.support import brute_force
from tests.support.compare import (
    as_rows,
    assert_same_rows,
    run_job_sql,
    values,
    without_suffix,
)
from tests.support.tables import to_arrow_table, read_table, write_tables


def make_xml_record(sale_id, amount, *items):
    items_xml = "".join(
        f"<Item><SKU>{sku}</SKU><Quantity>{quantity}</Quantity><UnitPrice>{price}</UnitPrice></Item>"
        for sku, quantity, price in items
    )
    payment_xml = f"<Payment><Amount>{amount}</Amount></Payment>"
    return f"<Entry><TransactionID>{sale_id}</TransactionID><Items>{items_xml}</Items>{payment_xml}</Entry>"


def test_amounts_are_allocated_pro_rata_to_the_cent(spark, tmp_path):
    records = [
        *[make_xml_record("by value", 90, ("A", 1, 10), ("B", -2, 10), ("C", "n/a", 5))]
        * 2,
        make_xml_record("thirds", -100, ("A", 1, 1), ("B", 1, 1), ("C", 1, 1)),
        make_xml_record("no values", 5, ("A", 0, 1), ("B", "", "")),
        make_xml_record("no items", 7),
        make_xml_record("no amount", "", ("A", 1, 1)),
    ]
    stage = write_tables(
        tmp_path,
        landed_xml=[
            {
                "file_name": "sales.xml",
                "content": f"<SalesData>{''.join(records)}</SalesData>",
            }
        ],
        landed_csv=[
            {
                "file_name": "Product.csv",
                "content": "header\nB,Kettle,Kitchen,10,USD,true",
            }
        ],
    )
    fact = as_rows(JOBS["gold_fact_line_items"](spark, stage))
    allocations = {}
    for sale_id, _, sku, amount in values(
        fact, "transaction_id", "item_no", "sku", "item_amount"
    ):
        allocations.setdefault(sale_id, []).append(f"{sku} {amount}")
    assert allocations == {
        "by value": ["A 30.00", "B 60.00", "C 0.00"],
        "thirds": ["A -33.33", "B -33.34", "C -33.33"],
        "no values": ["A 2.50", "B 2.50"],
        "no items": ["UNKNOWN_SKU 7.00"],
        "no amount": ["A None"],
    }
    assert {row["sku"] for row in fact if row["category"] == "Kitchen"} == {"B"}


def test_item_amounts_reconcile_with_silver_transactions(spark, folder):
    def sum_by_sale(rows, get_amount):
        totals = Counter()
        for row in map(without_suffix, rows):
            totals[row["transaction_id"], row["order_id"], row["currency"]] += Fraction(
                get_amount(row)
            )
        return dict(totals)

    def round_to_cents(sale):
        return Decimal(repr(sale["amount"] or 0)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=38)
        )

    records = [
        {**row, "source_format": "xml"}
        for row in brute_force.parse_xml_record_rows(read_table(folder, "landed_xml"))
    ]
    table = to_arrow_table(
        records, f"{RECORD_SCHEMA}, {LINEAGE_SCHEMA}, source_format string"
    )
    sales = run_job_sql("silver_transactions", folder, sales_records=table)
    items = as_rows(JOBS["gold_fact_line_items"](spark, folder))
    assert sum_by_sale(items, lambda item: item["item_amount"] or 0) == sum_by_sale(
        sales, round_to_cents
    )
    assert sum(item["item_no"] == 1 for item in items) == len(sales)


def test_products_bought_together_deduplicates_baskets_and_products(spark, tmp_path):
    baskets = [
        ("T1", "A B A"),
        ("T1", "A B A"),
        ("T2", "A B c"),
        ("T3", "A"),
        ("T4", "D UNKNOWN_SKU"),
        ("T5", ""),
    ]
    records = [
        make_xml_record(sale_id, 1, *[(sku, 1, 1) for sku in skus.split()])
        for sale_id, skus in baskets
    ]
    file = {
        "file_name": "sales.xml",
        "content": f"<SalesData>{''.join(records)}</SalesData>",
    }
    pairs = JOBS["products_bought_together"](
        spark, write_tables(tmp_path, landed_xml=[file])
    )
    expected = [
        ("A", "B", 2, 3, 2, 4 / 3),
        ("A", "c", 1, 3, 1, 4 / 3),
        ("B", "c", 1, 2, 1, 2),
    ]
    assert values(pairs, *pairs.columns) == expected


def test_splitting_large_basket_preserves_product_pairs(spark):
    items = spark.range(60).selectExpr(
        "if(id < 50, 'large', string(id % 3)) AS origin", "string(id % 50) AS sku"
    )
    assert_same_rows(
        compute_product_pair_lift(items, products_per_split=8),
        compute_product_pair_lift(items),
    )
