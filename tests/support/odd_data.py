"""Generators for small tables of edge-case values. All names, addresses and data corruption are synthetic.

Values are sampled from small pools so that duplicate keys, exact duplicate rows and ties are common.
"""

import json
import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from smeltery.sources.feeds import ALL_FEEDS, CSV_FEEDS, CUSTOMERS_C, TRANSACTIONS

BLANKS = [None, "", "  "]
NUMBERS = "1|2|-2|2.5|-0.5|+3|1.005|10.00|0|-0.0|1999e-2| 7 |5.|.5|1e30|1e999|NaN|1d|5,00|\t4|4\n|٣".split(
    "|"
)
DATES = (
    "2024-03-07|2024-04-07|2024-06-30|2024-12-24| 2024-03-07 |2024-03-10T02:30:00|2024-03-07T25:00:00|3/7/2024|"
    "03/07/2024|07-mAr-2024|7-Mar-2024|07-Xyz-2024|2023-02-29|13/1/2024|0000-01-01|2024|2024-03-07 soon|1900-01-01"
).split("|")
EMAILS = [
    "a@x.test",
    " A@X.test ",
    "a@@x..test",
    "b@x.test",
    "c@y.test",
    "d@y.test",
    "a.b@nohost",
    "n/a",
    *BLANKS,
]
NAMES = [
    "Ana Ruiz",
    " Ana Ruiz",
    "ana ruiz",
    "Éva Ng",
    'Bo "B" Li, Jr.',
    "😀 Wu",
    "～ Wu",
    *BLANKS,
]
TIERS = ["VIP", "Regular", "vip", None]
POOLS = {
    "trans_id": [*(f"T{n}" for n in range(25)), " T1", "TEMP-given", *BLANKS],
    "order_id": [
        *(f"O{n}" for n in range(14)),
        "O1 ",
        "UNKNOWN_Order",
        "---",
        "x END OF FILE",
        "order_id",
        *BLANKS,
    ],
    "customer_id": [
        *(f"C{n}" for n in range(40)),
        " C1",
        "UNKNOWN_CUSTID",
        "customer_id",
        *BLANKS,
    ],
    "payment_id": ["P1", "P2", "P10", "P3", "--- END OF FILE ---", *BLANKS],
    "sku": [*(f"S{n}" for n in range(14)), "s1", "S1 ", *BLANKS],
    "first_name": ["Ana", " Ana", "Éva", *BLANKS],
    "last_name": ["Ruiz", "Ng", *BLANKS],
    "customer_name": NAMES,
    "full_name": NAMES,
    "email": EMAILS,
    "loyalty_tier": TIERS,
    "segment": TIERS,
    "signup_source": ["Web", "Store", None],
    "is_active": ["true"] * 6 + ["TRUE", "true ", "false", "1", None],
    "order_date": DATES + BLANKS,
    "order_status": ["Complete", "Pending", None],
    "channel": ["Web", "web", "Store", None],
    "product_name": ["Blue Kettle", "Red Drill", "Red Kettle, <mini> & co", None],
    "description": [
        "Blue Kettle",
        "blue KETTLE",
        "Red Drill ",
        "a <b> & c",
        "???",
        *BLANKS,
    ],
    "category": ["Kitchen", "Tools", None],
    "quantity": NUMBERS + ["9223372036854775807", "-9223372036854775808"] + BLANKS,
    "unit_price": NUMBERS + BLANKS,
    "amount": NUMBERS + BLANKS,
    "currency": ["USD", "USD", "USD", "usd", "EUR", None],
    "payment_method": ["Card", "Cash", "", None],
    "status": ["Settled", "Settled", "Refunded", "Failed", "settled", None],
}
DOUBLES = [1.0, 2.5, -2.5, 1.005, 10.0, 0.0, float("nan"), float("inf"), None]
# Two timestamps are exactly 30 days apart across a DST transition, and a third is one second later.
TIMESTAMPS = [
    datetime(2024, 2, 20, 2, 30),
    datetime(2024, 3, 7, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 10),
    datetime(2024, 3, 10, 9),
    datetime(2024, 3, 21, 2, 30),
    datetime(2024, 3, 21, 2, 30, 1),
    datetime(2024, 11, 30, 23, 59, 59),
    datetime(2024, 12, 1),
    datetime(2025, 1, 2),
]

XML_EDGE_CASES = [
    "",
    " \r\n\t",
    "no markup here",
    "> backwards <",
    "<SalesData/>",
    "<!-- only a comment -->",
    "<Other><Thing/></Other>",
    "<a/> stray <b/>",
    '\n<?xml version="1.0"?><Transaction><TransactionID>late declaration</TransactionID></Transaction>',
    "<SalesData><transaction><TransactionID>lower</TransactionID></transaction><Header n='1'/></SalesData>",
    "<Transaction><transactionid>lower</transactionid><Payment><Amount>1<!-- c -->2</Amount></Payment></Transaction>",
    "<Transaction><TransactionID>&nbsp;</TransactionID></Transaction>",
    "<Transaction><TransactionID>&#0;</TransactionID></Transaction>",
    "<Sale><Items><Item><Description><![CDATA[<Entry></Entry> &]]>&#233;</Description></Item></Items></Sale>",
    "<SalesData><Entry><TransactionID>1</TransactionID></Entry><!-- open <Entry><Payment/></Entry>",
]
JSON_EDGE_CASES = [
    "{}",
    ' {"TransactionID": "padded"} ',
    '{"TransactionID":"a"}{"TransactionID":"b"}',
    '{"TransactionID":"a"},{"TransactionID":"b"}',
    '{"TransactionID":"a"} trailing',
    '{"TransactionID":"a"}]',
    '[{"TransactionID":"a"}]',
    "{'TransactionID':'single'}",
    '{"Payment":{"Amount":NaN}}',
    '{"TransactionID":"a",}',
    '{"Extra":"tab\tinside"}',
    '{"Extra":[1,2}',
    '{"transactionid":"lower","Order":"text","Items":{"Item":[]},"Payment":{"Amount":1e400,"Method":"kept"}}',
    '{"Order":{"Customer":[1],"OrderID":"kept"},"Items":{"Item":[null,{"SKU":"second"}]}}',
    '{"Items":{"Item":[{"SKU":"kept","UnitPrice":5,"Quantity":9223372036854775807},7]}}',
    "null",
    "7",
    "  ",
    "--- END OF FILE ---",
]


def generate_tables(seed):
    """Generate rows for every input table."""
    rng = random.Random(seed)
    raw = {
        f"raw_{feed.name}": _generate_raw_rows(
            rng, feed, 500 if feed is TRANSACTIONS else 90
        )
        for feed in ALL_FEEDS
    }
    raw["raw_customers_c"] += [{field: field} for field in CUSTOMERS_C.fields] + [
        {"email": "Email"}
    ]
    sales = raw["raw_transactions"][:60]
    csv_names = [suffix for feed in CSV_FEEDS for suffix in feed.endings] * 3 + [
        "customer.csv",
        "unknown.csv",
    ]
    landed_csv = _files(
        rng,
        [(name, _generate_csv_text(rng, name)) for name in csv_names]
        + [("Orders.csv", "")],
    )
    raw["raw_orders_a"][0]["file_name"] = next(
        f["file_name"] for f in landed_csv if "Orders" in f["file_name"]
    )
    xml_texts = (
        XML_EDGE_CASES
        + [_generate_xml_text(rng, sales) for _ in range(60)]
        + ["<SalesData/>"]
    )
    json_texts = ["", "\r\n".join(JSON_EDGE_CASES)] + [
        _generate_json_text(rng, sales) for _ in range(8)
    ]
    return {
        **raw,
        "landed_csv": landed_csv,
        "landed_xml": _files(
            rng, [(rng.choice(["a.xml", "b.txt"]), text) for text in xml_texts]
        ),
        "landed_json": _files(rng, [("sales.json", text) for text in json_texts]),
        "landed_dialects": _generate_dialect_files(rng),
    }


def _generate_raw_rows(rng, feed, n_rows):
    def sample_value(field):
        return rng.choice(
            TIMESTAMPS
            if field == "ingested_at"
            else DOUBLES if field in feed.numbers else POOLS[field]
        )

    fields = [*feed.fields, "ingested_at"]
    rows = []
    while len(rows) < n_rows:
        if rows and rng.random() < 0.5:
            rows.append(
                {
                    **rng.choice(rows),
                    **{
                        f: sample_value(f) for f in rng.sample(fields, rng.randrange(3))
                    },
                }
            )
        else:
            rows.append(
                {
                    **{field: sample_value(field) for field in fields},
                    "file_name": f"old{rng.randrange(4)}",
                }
            )
    return rows


def _files(rng, named_contents):
    return [
        {
            "file_name": f"{index}{rng.choice(['_', ' (2) ', '+', '%20', '[é]'])}{name}",
            "landed_at": datetime(2025, 1, 1) + timedelta(days=rng.randrange(3)),
            "content": content,
        }
        for index, (name, content) in enumerate(named_contents)
    ]


def _generate_csv_text(rng, name, separator=",", quote='"'):
    feed = next((feed for feed in CSV_FEEDS if name in feed.endings), CUSTOMERS_C)

    def generate_field(column):
        text = (rng.choice(POOLS[column]) or "").replace("\n", "")
        return (
            quote + text.replace(quote, quote * 2) + quote
            if separator in text or rng.random() < 0.2
            else text
        )

    def generate_line():
        if rng.random() < 0.25:
            return "".join(
                rng.choices(
                    [quote, quote, separator, "x", " ", "\\", "\rx", "#"],
                    k=rng.randrange(7),
                )
            )
        return separator.join(map(generate_field, feed.fields))

    header = rng.choice(["", "﻿"]) + separator.join(feed.fields)
    return rng.choice(["\n", "\r\n"]).join(
        [rng.choice([header] * 5 + [""]), *(generate_line() for _ in range(25)), header]
    )


def _generate_dialect_files(rng):
    dialects = [
        (None, None),
        (";", "'"),
        ("|", None),
        ("\t", '"'),
        ("\\", "]"),
        ("x", "^"),
        ("§", "$"),
        ("-", "&"),
    ]
    dialect_specs = [
        (*dialect, charset)
        for dialect in dialects
        for charset in (None, "ISO-8859-1", "UTF-16LE")
    ]
    dialect_specs += [
        (";;", None, None),
        ("", None, None),
        ("'", "'", None),
        (None, None, "UTF-32"),
        (None, None, "utf-8"),
    ]
    files = []
    for separator, quote, charset in dialect_specs:
        text = _generate_csv_text(rng, "Customer.CSV", separator or ",", quote or '"')
        content = text.encode(
            rng.choice([charset or "UTF-8"] * 3 + ["ISO-8859-1"]), errors="replace"
        )
        files.append(("Customer.dat", content[: len(content) - rng.randrange(2)]))
    columns = ("field_sep", "quote_char", "charset")
    return [
        {**file, **dict(zip(columns, dialect))}
        for file, dialect in zip(_files(rng, files), dialect_specs)
    ]


def _split_full_name(sale):
    first, _, last = (sale["full_name"] or "").rpartition(" ")
    return (first, last) if sale["full_name"] else (None, "Alone")


def _generate_xml_text(rng, sales):
    def render_leaf(tag, text, attributes=""):
        return "" if text is None else f"<{tag}{attributes}>{escape(text)}</{tag}>"

    def render_item(sale):
        currency = f' currency="{sale["currency"]}"' if sale["currency"] else ""
        product = render_leaf("SKU", sale["sku"]) + render_leaf(
            "Description", sale["description"]
        )
        numbers = render_leaf("Quantity", sale["quantity"]) + render_leaf(
            "UnitPrice", sale["unit_price"], currency
        )
        return f"<Item>{product}{numbers}</Item>"

    def render_order(sale):
        first, last = _split_full_name(sale)
        name = render_leaf("FirstName", first) + render_leaf(
            rng.choice(["LastName"] * 3 + ["LastLastName"]), last
        )
        emails = render_leaf("Email", sale["email"]) + rng.choice(
            ["", "", "", "<Email>second@x.test</Email>"]
        )
        customer = f"<Customer>{render_leaf('CustomerID', sale['customer_id'])}<Name>{name}</Name>{emails}</Customer>"
        return f"<Order>{render_leaf('OrderID', sale['order_id'])}{render_leaf('OrderDate', sale['order_date'])}{customer}</Order>"

    def generate_record(tag):
        sale = rng.choice(sales)
        items = "".join(map(render_item, [sale, *rng.sample(sales, rng.randrange(3))]))
        payment = render_leaf("Method", sale["payment_method"]) + render_leaf(
            "Amount", sale["amount"]
        )
        parts = [
            render_leaf("TransactionID", sale["trans_id"]),
            render_order(sale),
            f"<Items>{items}</Items>",
        ]
        parts += [
            f"<Payment>{payment}</Payment>",
            rng.choice(["", "", "<Items/>", "<!-- <Entry></Entry> -->"]),
        ]
        return (
            f"<{tag}>"
            + "\n".join(rng.sample(parts, rng.choice([5, 5, 5, 3])))
            + f"</{tag}>"
        )

    def generate_root():
        if rng.random() < 0.3:
            return generate_record("Transaction")
        tags = rng.choices(
            ["Transaction", "Transaction", "Entry", "Sale", "SalesData"],
            k=rng.randrange(1, 5),
        )
        children = [
            *map(generate_record, tags),
            rng.choice(["", "", "<Header/>", render_order(rng.choice(sales))]),
        ]
        return (
            "<SalesData>"
            + "".join(rng.sample(children, len(children)))
            + "</SalesData>"
        )

    text = rng.choice(["", '<?xml version="1.0"?>\n']) + "\n".join(
        generate_root() for _ in range(rng.randrange(1, 3))
    )
    malformed_variants = [
        f"banner\n{text}\n--- END OF FILE ---",
        f"From: <export@x.test>\n{text}",
        text[: rng.randrange(len(text))],
        text.replace("</Order>", "", 1),
        text.replace("</Order>", "this & that</Order>", 1),
    ]
    return rng.choice([text] * 7 + malformed_variants)


def _generate_json_text(rng, sales):
    def generate_line(sale):
        first, last = _split_full_name(sale)
        customer = {
            "CustomerID": sale["customer_id"],
            "Name": {"FirstName": first, "LastName": last},
        }
        item = {
            "SKU": sale["sku"],
            "Description": sale["description"],
            "Quantity": sale["quantity"],
        }
        price = {
            "value": rng.choice([sale["unit_price"]] * 4 + [-2.5, 3]),
            "currency": sale["currency"],
        }
        record = {
            "TransactionID": sale["trans_id"],
            "Order": {
                "OrderID": sale["order_id"],
                "OrderDate": sale["order_date"],
                "Customer": {**customer, "Email": sale["email"]},
            },
            "Items": {"Item": [{**item, "UnitPrice": price}, {"SKU": "second"}]},
            "Payment": {"Method": sale["payment_method"], "Amount": sale["amount"]},
        }
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        return rng.choice([text] * 6 + ["", text[: rng.randrange(len(text))]])

    return "\n".join(map(generate_line, rng.sample(sales, 20)))
