"""End-to-end tests on a small stage with hand-computed expected tables. All customers, sales and data errors are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from smeltery.jobs import JOBS
from smeltery.plans.bronze.loading import bronze_table
from smeltery.plans.gold.facts import build_fact_transactions
from smeltery.plans.reports.sales import aggregate_sales
from smeltery.plans.silver.layer import StoredSilver
from smeltery.sources.feeds import TRANSACTIONS
from smeltery.storage.load_table import REJECTS
from smeltery.storage.warehouse import Warehouse
from tests.support.compare import values
from tests.support.tables import write_loose_files


def make_xml_record(
    trans_id,
    order_id,
    order_date,
    customer_id,
    full_name,
    email,
    sku,
    quantity,
    amount,
    last_tag="LastName",
):
    first_name, last_name = full_name.split()
    return f"""<Transaction>{"" if trans_id is None else f"<TransactionID>{trans_id}</TransactionID>"}
      <Order><OrderID>{order_id}</OrderID><OrderDate>{order_date}</OrderDate><Customer><CustomerID>{customer_id}</CustomerID>
        <Name><FirstName>{first_name}</FirstName><{last_tag}>{last_name}</{last_tag}></Name><Email>{email}</Email>
      </Customer></Order>
      <Items><Item><SKU>{sku}</SKU><Quantity>{quantity}</Quantity><UnitPrice currency="USD">10.50</UnitPrice></Item>
        <Item><SKU>ignored</SKU></Item></Items>
      <Payment><Method>Cash</Method><Amount>{amount}</Amount></Payment>
    </Transaction>"""


FIRST_SALE = make_xml_record(
    "X1", "O1", "2024-01-15", "A1", "Ana Ruiz", "ANA@@shop..test", "S1", "-2", "21.00"
)
SECOND_SALE = make_xml_record(
    "X2", "O1", "2024-01-15", "A1", "Ana Ruiz", "ana@shop.test", "S2", "1", "7.00"
)
EMPTY_ID_SALE = make_xml_record(
    "", "O2", "", "A2", "Bo Kim", "", "S2", "x", "", last_tag="LastLastName"
)
MISSING_ID_SALE = make_xml_record(
    None, "O9", "2024-01-20", "A1", "Ana Ruiz", "ana@shop.test", "S1", "1", "99.00"
)
STAGE_FILES = {
    "1.xml": f"<SalesData>{FIRST_SALE}{FIRST_SALE}{SECOND_SALE}</SalesData>",
    "2.xml": f"Nightly export\n<SalesData>{EMPTY_ID_SALE}{MISSING_ID_SALE}</SalesData>\n--- END OF FILE ---",
    "3.txt": make_xml_record(
        "X3", "O3", "2024-02-01", "C1", "Di Wu", "di@shop.test", "S3", "1", "-5.00"
    ),
    "4.xml": SECOND_SALE.replace("X2", "X4").replace("</Order>", ""),
    "a_Customer.csv": """header
A1,Ana,Ruiz, Ana@Shop.TEST ,VIP,Web,true
A1,Ana,Ruiz, Ana@Shop.TEST ,VIP,Web,true
A2,Bo,,bo.shop.test,Regular,Mobile,true
A3,Cy,Lee,cy@shop.test,Premier,Web,TRUE
,No,Key,no@shop.test,VIP,Web,true
--- END OF FILE ---""",
    "c_Customer.CSV": "header\nC1,Di Wu,di@@shop..test,Premier,true\nC2,Ed Ng,ed@shop.test,Regular,false",
    "Orders.csv": "header\nO1,A1,2024-01-15,Complete,Web\nO2,A2,,Pending,Mobile\n--- END OF FILE ---",
    "Order.csv": "header\nO3,C1,2024-02-30,Complete\n,C1,2024-03-01,Pending",
    "Product.csv": "header\nS1,Ring,Jewelry,-10.50,USD,TRUE\nS2,Bolt,Tools,n/a,USD,true",
    "Products.csv": "header\nS3,Gear,Tools,4.00,USD,false",
    "Payments.csv": """header
P1,O1,Card,21.00,USD,Failed
P2,O1,Transfer,21.00,USD,Settled
P3,O3,Card,-5,USD,Refunded
,O2,Cash,1,USD,Settled""",
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    stage = write_loose_files(
        tmp_path_factory.mktemp("stage"),
        [{"file_name": name, "content": text} for name, text in STAGE_FILES.items()],
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    JOBS["files_to_star_schema"](spark, stage, warehouse.root)
    return warehouse


def test_quarantines_only_file_with_unclosed_tag(built):
    assert values(bronze_table(built, TRANSACTIONS).read(REJECTS), "file_name") == [
        ("4.xml",)
    ]


def test_dimensions(built):
    assert values(
        built.table("gold/dim_customers").read(), "customer_id", "full_name", "email"
    ) == [
        ("A1", "Ana Ruiz", "ana@shop.test"),
        ("A2", "Unknown", None),
        ("C1", "Di Wu", "di@@shop..test"),
    ]
    assert values(built.table("gold/dim_products").read(), "sku", "unit_price") == [
        ("S1", 10.5),
        ("S2", None),
    ]


def test_orders_and_payments(built):
    assert values(
        built.table("silver/orders").read(), "order_id", "order_date", "channel"
    ) == [
        ("O1", date(2024, 1, 15), "Web"),
        ("O2", date(1900, 1, 1), "Mobile"),
        ("O3", date(1900, 1, 1), None),
    ]
    assert values(built.table("silver/payments").read(), "payment_id") == [
        ("P1",),
        ("P2",),
        ("P3",),
    ]


def test_transactions(built):
    columns = (
        "transaction_id",
        "full_name",
        "email",
        "quantity",
        "amount_quality_status",
    )
    assert values(built.table("silver/transactions").read(), *columns) == [
        ("TEMP-O2", "Bo Kim", "ivalid_email", None, "ERROR: Missing Revenue"),
        ("X1", "Ana Ruiz", "ana@shop.test", 2, "OK"),
        ("X2", "Ana Ruiz", "ana@shop.test", 1, "OK"),
        ("X3", "Di Wu", "di@shop.test", 1, "WARNING: Zero or Negative Value"),
    ]


def test_fact_sales_deduplicates_by_order_and_fact_transactions_keeps_all(built):
    columns = (
        "transaction_id",
        "loyalty_tier",
        "channel",
        "product_name",
        "payment_method",
        "status",
    )
    assert values(built.table("gold/fact_sales").read(), *columns) == [
        ("TEMP-O2", "Regular", "Mobile", "Bolt", None, None),
        ("X1", "VIP", "Web", "Ring", "Card", "Failed"),
        ("X3", "Premier", None, None, "Card", "Refunded"),
    ]
    assert build_fact_transactions(StoredSilver(built)).count() == 4


def test_sales_by_channel(built):
    assert set(
        aggregate_sales(built.table("gold/fact_sales").read(), "channel").collect()
    ) == {
        ("Web", "USD", 1, Decimal("21.00")),
        ("Mobile", "USD", 1, None),
        (None, "USD", 1, Decimal("-5.00")),
    }
