"""Simple, unoptimised reference parsers for every input format. They share no parsing code with the library."""

import json
import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from smeltery.sources.feeds import CSV_FEEDS

RECORD_TAGS = ("SalesData", "Transaction", "Entry")
FIELD_PATHS = {
    "trans_id": "TransactionID",
    "order_id": "Order/OrderID",
    "order_date": "Order/OrderDate",
    "customer_id": "Order/Customer/CustomerID",
    "first_name": "Order/Customer/Name/FirstName",
    "last_name": "Order/Customer/Name/LastName",
    "misspelt_last_name": "Order/Customer/Name/LastLastName",
    "email": "Order/Customer/Email",
    "sku": "Items/Item/SKU",
    "description": "Items/Item/Description",
    "quantity": "Items/Item/Quantity",
    "unit_price": "Items/Item/UnitPrice",
    "currency": "Items/Item/UnitPrice@currency",
    "payment_method": "Payment/Method",
    "amount": "Payment/Amount",
}


def number(text):
    if text is None or not set(text.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_quantity(text):
    if number(text) is None or abs(number(text)) > 1e20:
        return None
    quantity = abs(int(Decimal(text.strip()).to_integral_value(ROUND_HALF_UP)))
    return quantity if quantity < 2**63 else None


def build_flat_record(raw_fields):
    """Build the 13-field transaction record from the raw text extracted at each field path."""
    first = raw_fields["first_name"]
    last = raw_fields["last_name"]
    price = number(raw_fields["unit_price"])
    return {
        **{
            field: text
            for field, text in raw_fields.items()
            if not field.endswith("_name")
        },
        "full_name": None if first is None or last is None else f"{first} {last}",
        "quantity": parse_quantity(raw_fields["quantity"]),
        "unit_price": None if price is None else abs(price),
        "amount": number(raw_fields["amount"]),
    }


def get_lineage(file):
    return {"file_name": file["file_name"], "ingested_at": file["landed_at"]}


def lines(text):
    return [
        (line_no, line)
        for line_no, line in enumerate(re.split("\r?\n", text), 1)
        if line
    ]


def parse_csv_fields(line, separator=",", quote='"'):
    """Split a CSV line into fields one character at a time. Return None if the line is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state != "quoted" and character == separator:
            fields.append("")
            state = "start"
        elif character == quote and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != quote:
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def parse_csv_lines(file, *dialect):
    return [
        (line_no, line, parse_csv_fields(line, *dialect))
        for line_no, line in lines(file["content"])
        if line_no > 1
    ]


def feed_of(file):
    return next(
        (feed for feed in CSV_FEEDS if file["file_name"].endswith(feed.endings)), None
    )


def parse_csv_rows(file, feed, *dialect):
    rows = []
    for _, _, fields in parse_csv_lines(file, *dialect):
        if fields is not None:
            raw_fields = {
                name: text or None
                for name, text in zip(feed.fields, fields + [""] * len(feed.fields))
            }
            rows.append(
                {
                    **raw_fields,
                    **{name: number(raw_fields[name]) for name in feed.numbers},
                    **get_lineage(file),
                }
            )
    return rows


def parse_feed_rows(files, feed):
    return [
        row
        for file in files
        if feed_of(file) is feed
        for row in parse_csv_rows(file, feed)
    ]


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            line, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_rows(files):
    def get_value_at_path(value, path):
        for key in re.split(
            "[/@]", path + "/value" if path.endswith("UnitPrice") else path
        ):
            value = value.get(key) if isinstance(value, dict) else None
            if key == "Item":
                value = value[0] if isinstance(value, list) and value else None
        return value

    return [
        {
            **build_flat_record(
                {f: get_value_at_path(record, path) for f, path in FIELD_PATHS.items()}
            ),
            "line_no": line_no,
            **get_lineage(file),
        }
        for file in files
        for line_no, line in lines(file["content"])
        if (record := parse_json_object(line)) is not None
    ]


def parse_top_level_elements(text):
    """Return the top-level XML elements, or None if the text is not a well-formed sequence of elements."""
    try:
        wrapper = ElementTree.fromstring(
            "<w>" + re.sub(r"\A<\?xml version=.*?\?>", "", text) + "</w>"
        )
    except ElementTree.ParseError:
        return None
    outer_text = "".join(
        [wrapper.text or "", *(element.tail or "" for element in wrapper)]
    )
    return list(wrapper) if len(wrapper) and not outer_text.strip(" \t\r\n") else None


def trim_to_markup(text):
    return text[text.index("<") : text.rfind(">") + 1] if "<" in text else ""


def usable_text(file):
    return next(
        (
            text
            for text in (file["content"], trim_to_markup(file["content"]))
            if parse_top_level_elements(text)
        ),
        None,
    )


def parse_usable_files(files):
    return [
        (file, parse_top_level_elements(usable_text(file)))
        for file in files
        if usable_text(file)
    ]


def get_text_at_path(element, path):
    path, _, attribute = path.partition("@")
    matches = [] if element is None else [element]
    for tag in path.split("/"):
        matches = [child for parent in matches[:1] for child in parent.findall(tag)]
    if not matches:
        return None
    return matches[0].get(attribute) if attribute else "".join(matches[0].itertext())


def extract_xml_fields(child, root):
    def coalesce(*candidates):
        return next((text for text in candidates if text is not None), None)

    raw_fields = {
        field: coalesce(get_text_at_path(child, path), get_text_at_path(root, path))
        for field, path in FIELD_PATHS.items()
    }
    raw_fields["last_name"] = coalesce(
        get_text_at_path(child, FIELD_PATHS["misspelt_last_name"]),
        raw_fields["last_name"],
    )
    for field in ("order_id", "order_date"):
        raw_fields[field] = coalesce(
            get_text_at_path(root, FIELD_PATHS[field]), raw_fields[field]
        )
    return raw_fields


def parse_flat_xml_rows(files):
    return [
        {**build_flat_record(extract_xml_fields(child, root)), **get_lineage(file)}
        for file, roots in parse_usable_files(files)
        for root in roots
        for child in root
    ]


def extract_xml_records(files):
    """Yield (record key, file, record element or None, top-level element) for each sales record."""
    for file, roots in parse_usable_files(files):
        tag_counts = Counter()
        for root in roots:
            records = [(child.tag, child) for child in root if child.tag in RECORD_TAGS]
            if not records and any(
                child.tag in ("TransactionID", "Order", "Items", "Payment")
                for child in root
            ):
                records = [("", None)]
            for tag, child in records:
                yield {
                    "file_name": file["file_name"],
                    "record_tag": tag,
                    "record_pos": tag_counts[tag],
                }, file, child, root
                tag_counts[tag] += 1


def parse_xml_record_rows(files):
    return [
        {
            **record_key,
            **build_flat_record(extract_xml_fields(child, root)),
            **get_lineage(file),
        }
        for record_key, file, child, root in extract_xml_records(files)
    ]
