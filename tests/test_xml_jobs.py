"""Test the XML jobs against a brute-force reference parser."""

import re
from collections import Counter, defaultdict

import pytest

from smeltery.jobs import JOBS
from tests.support import brute_force
from tests.support.brute_force import (
    FIELD_PATHS,
    trim_to_markup,
    get_text_at_path,
    parse_top_level_elements,
    usable_text,
)
from tests.support.compare import as_rows, assert_same_rows
from tests.support.tables import read_table, write_tables


@pytest.fixture
def files(folder):
    return read_table(folder, "landed_xml")


@pytest.mark.parametrize("job", ["bronze_transactions", "load_xml"])
def test_loads_parseable_files_unchanged(spark, folder, files, job):
    expected = [
        {"src": f["content"], "file_name": f["file_name"]}
        for f in files
        if parse_top_level_elements(f["content"])
    ]
    assert_same_rows(JOBS[job](spark, folder), expected, ignore=["ingested_at"])


def test_try_parse_returns_either_document_or_error_per_file(spark, folder, files):
    rows = as_rows(JOBS["xml_try_parse"](spark, folder))
    expected = [
        {
            "file_name": f["file_name"],
            "src": parse_top_level_elements(f["content"]) and f["content"],
        }
        for f in files
    ]
    assert_same_rows(rows, expected, ignore=["fault"])
    assert all((row["src"] is None) != (row["fault"] is None) for row in rows)


def test_strips_envelopes(spark, folder, files):
    trimmed_rows = [
        {"file_name": file["file_name"], "src": trim_to_markup(file["content"])}
        for file in files
    ]
    assert_same_rows(
        JOBS["xml_strip_envelope"](spark, folder),
        [row for row in trimmed_rows if parse_top_level_elements(row["src"])],
    )


def test_failed_files_are_recovered_or_quarantined(spark, folder, files):
    expected = [
        {
            **file,
            "src": usable_text(file),
            "outcome": "recovered" if usable_text(file) else "quarantined",
        }
        for file in files
        if not parse_top_level_elements(file["content"])
    ]
    assert_same_rows(
        JOBS["bronze_xml_rescue"](spark, folder), expected, ignore=["landed_at"]
    )


@pytest.mark.parametrize("job", ["silver_xml_flatten", "stream_xml_flatten"])
def test_flatten_returns_one_row_per_child_element(spark, folder, files, job):
    assert_same_rows(JOBS[job](spark, folder), brute_force.parse_flat_xml_rows(files))


def test_extracts_child_positions_and_path_values(spark, folder, files):
    expected = []
    for file, roots in brute_force.parse_usable_files(files):
        tag_counts = Counter()
        for child in (child for root in roots for child in root):
            record_key = {
                "file_name": file["file_name"],
                "record_tag": child.tag,
                "record_pos": tag_counts[child.tag],
            }
            expected.append(
                record_key
                | {
                    field: get_text_at_path(child, path)
                    for field, path in FIELD_PATHS.items()
                }
            )
            tag_counts[child.tag] += 1
    assert_same_rows(JOBS["xml_extract_paths"](spark, folder), expected)
    assert_same_rows(
        JOBS["flatten_children"](spark, folder), expected, ignore=FIELD_PATHS
    )


def test_returns_exactly_one_row_per_record(spark, folder, files):
    assert_same_rows(
        JOBS["keep_record_tags"](spark, folder),
        brute_force.parse_xml_record_rows(files),
    )


@pytest.mark.parametrize(
    "job", ["xml_extract_attribute", "xml_layout_fallback", "xml_tag_aliases"]
)
def test_fields_fall_back_between_layouts_and_tags(spark, folder, files, job):
    result_df = JOBS[job](spark, folder)
    expected = []
    for record_key, _, child, root in brute_force.extract_xml_records(files):
        all_fields = record_key | brute_force.extract_xml_fields(child, root)
        all_fields |= {
            f"own_{field}": get_text_at_path(child, path)
            for field, path in FIELD_PATHS.items()
        }
        all_fields |= {
            f"top_{field}": get_text_at_path(root, path)
            for field, path in FIELD_PATHS.items()
        }
        all_fields["misspelt_tag"] = all_fields["own_misspelt_last_name"] is not None
        expected.append({column: all_fields[column] for column in result_df.columns})
    assert_same_rows(result_df, expected)


def test_returns_one_row_per_item_in_first_items_element(spark, folder, files):
    expected = []
    for record_key, _, child, root in brute_force.extract_xml_records(files):
        ids = {
            field: brute_force.extract_xml_fields(child, root)[field]
            for field in ("trans_id", "order_id")
        }
        for item_no, item in enumerate(
            (root if child is None else child).findall("Items[1]/Item"), 1
        ):
            quantity = brute_force.parse_quantity(get_text_at_path(item, "Quantity"))
            price = brute_force.number(get_text_at_path(item, "UnitPrice"))
            fields = {
                "item_no": item_no,
                "sku": get_text_at_path(item, "SKU"),
                "description": get_text_at_path(item, "Description"),
                "quantity": quantity,
                "unit_price": price and abs(price),
                "currency": get_text_at_path(item, "UnitPrice@currency"),
                "line_amount": (
                    None if None in (quantity, price) else quantity * abs(price)
                ),
            }
            expected.append(record_key | ids | fields)
    assert_same_rows(JOBS["xml_line_items"](spark, folder), expected)


def test_counts_occurrences_of_every_xml_path(spark, folder, files):
    occurrences_by_path = defaultdict(list)

    def visit(element, parent_path, file):
        path = f"{parent_path}/{element.tag}"
        for node_path in [path, *(f"{path}/@{name}" for name in element.attrib)]:
            occurrences_by_path[node_path].append(file)
        for child in element:
            visit(child, path, file)

    for file, roots in brute_force.parse_usable_files(files):
        for root in roots:
            visit(root, "", file)
    expected = [
        {
            "path": path,
            "occurrences": len(source_files),
            "n_files": len({file["file_name"] for file in source_files}),
            "first_seen": min(file["landed_at"] for file in source_files),
        }
        for path, source_files in occurrences_by_path.items()
    ]
    assert_same_rows(JOBS["xml_path_census"](spark, folder), expected)


def test_reports_parse_error_category_and_location(spark, folder, files):
    def classify_error(text):
        escaped = re.sub(
            r"&(?!#\d+;|#x[\da-fA-F]+;|(lt|gt|amp|apos|quot);)",
            "&amp;",
            trim_to_markup(text),
        )
        checks = {
            "empty": not text.strip(" \t\r\n"),
            "no_markup": not trim_to_markup(text),
            "envelope": parse_top_level_elements(trim_to_markup(text)),
            "bare_ampersand": parse_top_level_elements(escaped),
        }
        return next((name for name, applies in checks.items() if applies), "structure")

    rows = as_rows(JOBS["xml_fault_diagnosis"](spark, folder))
    expected = [
        {
            "file_name": file["file_name"],
            "fault": classify_error(file["content"]),
            "n_chars": len(file["content"]),
        }
        for file in files
        if not parse_top_level_elements(file["content"])
    ]
    assert_same_rows(rows, expected, ignore=["detail"])
    assert all(re.search(r"line \d+, column \d+", row["detail"]) for row in rows)


def test_intact_records_are_salvaged_from_quarantined_files(spark, folder, files):
    expected = []
    for file in (file for file in files if not usable_text(file)):
        text = re.sub(r"(?s)<!--.*?-->", "", file["content"])
        candidates = re.finditer(
            r"(?s)<(Transaction|Entry)>((?!<Transaction>|<Entry>).)*?</\1>", text
        )
        for record_no, (record,) in enumerate(
            filter(None, (parse_top_level_elements(c[0]) for c in candidates)), 1
        ):
            fields = {
                f: get_text_at_path(record, FIELD_PATHS[f])
                for f in ("trans_id", "order_id", "customer_id", "sku", "currency")
            }
            amount = brute_force.number(get_text_at_path(record, FIELD_PATHS["amount"]))
            expected.append(
                {
                    "file_name": file["file_name"],
                    "record_no": record_no,
                    **fields,
                    "amount": amount,
                }
            )
    assert_same_rows(JOBS["xml_salvage_records"](spark, folder), expected)


@pytest.mark.parametrize(
    ("opening", "n_records"),
    [
        ("<SalesData>", 30_000),
        ('<SalesData xmlns="urn:sales">', 2),
        ('<SalesData till:id="7">', 2),
        ('<?xml version="1.0" encoding="ISO-8859-1"?><SalesData>', 2),
    ],
)
def test_file_size_namespaces_and_declarations_do_not_affect_records(
    spark, tmp_path, opening, n_records
):
    records = "".join(
        f"<Entry><TransactionID>é{n}</TransactionID></Entry>" for n in range(n_records)
    )
    content = f"{opening}{records}<Order><OrderID>shared</OrderID></Order></SalesData>"
    stage = write_tables(
        tmp_path, landed_xml=[{"file_name": "sales.xml", "content": content}]
    )
    rows = (
        JOBS["keep_record_tags"](spark, stage)
        .select("record_pos", "trans_id", "order_id")
        .collect()
    )
    assert sorted(rows) == [(n, f"é{n}", "shared") for n in range(n_records)]


def test_extracts_arbitrary_paths(spark, tmp_path):
    content = '<SalesData><Entry id="7"><Card kind="gold">A</Card><Card>B</Card></Entry><Entry/></SalesData>'
    stage = write_tables(
        tmp_path, landed_xml=[{"file_name": "sales.xml", "content": content}]
    )
    result_df = JOBS["xml_extract_paths"](
        spark, stage, ["@id", "Card", "Card/@kind"]
    ).drop("file_name", "record_tag")
    assert as_rows(result_df) == [
        {"record_pos": 0, "@id": "7", "Card": "A", "Card/@kind": "gold"},
        {"record_pos": 1, "@id": None, "Card": None, "Card/@kind": None},
    ]


def test_strict_parse_raises_only_on_malformed_file(spark, tmp_path):
    valid_file = {"file_name": "good.xml", "content": "<a/>"}
    malformed_file = {"file_name": "bad.xml", "content": "<a>\n</b>"}
    parse = JOBS["xml_try_parse"]
    assert (
        parse(
            spark, write_tables(tmp_path / "good", landed_xml=[valid_file]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="bad.xml: mismatched tag at line 2"):
        parse(
            spark,
            write_tables(tmp_path / "bad", landed_xml=[valid_file, malformed_file]),
            strict=True,
        ).count()


def test_arrow_batches_stay_within_size_limit(spark, configure, monkeypatch, tmp_path):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "256m"})
    monkeypatch.setattr(
        "smeltery.sources.xml.documents.spread",
        lambda files_df, _: files_df.coalesce(1),
    )
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 5 * 2**20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_size_check)
    content = f"<SalesData><Entry/>{' ' * 100_000}</SalesData>"
    stage = write_tables(
        tmp_path,
        landed_xml=[{"file_name": f"{n}.xml", "content": content} for n in range(200)],
    )
    assert JOBS["keep_record_tags"](spark, stage).count() == 200
