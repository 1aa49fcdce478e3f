"""Test XML repair by corrupting valid documents and checking that they are restored. All corruption is synthetic."""

import random
import re
from xml.etree.ElementTree import fromstring

import pytest

from smeltery.jobs import JOBS
from smeltery.sources.xml.layout import get_parent_tags
from smeltery.sources.xml.mending import repair_xml
from tests.support import brute_force
from tests.support.compare import as_rows, assert_same_rows, values
from tests.support.tables import read_table, write_tables

RECORD = (
    "<TransactionID>T1</TransactionID><Order><OrderID>O1</OrderID><Customer><Name><FirstName>Ana</FirstName>"
    "<LastName>Ruiz</LastName></Name><Email>a@x.test</Email><LoyaltyCard>L1</LoyaltyCard></Customer></Order>"
    "<Items><Item><Description><![CDATA[<b> & more]]></Description><UnitPrice currency='USD'>10.50</UnitPrice></Item>"
    "<Item><SKU>S&amp;2</SKU><Quantity/></Item></Items><Payment><Amount>1250.00</Amount></Payment>"
)
LAYOUTS = [
    f"<SalesData><Transaction>{RECORD}</Transaction><Entry>{RECORD}</Entry></SalesData>",
    f"<Transaction>{RECORD}</Transaction><Transaction>{RECORD}</Transaction>",
]


def repair_xml_text(text):
    return next(repair_xml(text.encode(), get_parent_tags()))


@pytest.mark.parametrize("document", LAYOUTS)
def test_restores_any_single_missing_end_tag(document):
    assert repair_xml_text(document) == (document, 0, False)
    for tag in re.finditer(r"</\w+>", document):
        malformed_xml = document[: tag.start()] + document[tag.end() :]
        assert repair_xml_text(malformed_xml) == (document, 1, False), tag


def test_truncation_at_any_offset_keeps_only_complete_values():
    def get_leaf_values(text):
        return [
            (element.tag, element.text)
            for element in fromstring(text).iter()
            if element.text
        ]

    document = LAYOUTS[0]
    for length in range(len("<SalesData>"), len(document)):
        recovered_values = get_leaf_values(repair_xml_text(document[:length])[0])
        assert recovered_values == get_leaf_values(document)[: len(recovered_values)]
        assert len(recovered_values) >= len(
            re.findall(r"(?:[^>]|\]\]>)</", document[:length])
        )


def test_strips_envelope_and_unmatched_tags_and_escapes_special_characters():
    malformed_xml = "From: <export@x.test>\n<?xml version='1.0'?><Entry></Lost><SKU>a & b < c\n  </Entry>\n--- END ---"
    assert repair_xml_text(malformed_xml) == (
        "<Entry><SKU>a &amp; b &lt; c</SKU></Entry>",
        1,
        False,
    )


def test_recovers_records_from_files_missing_an_end_tag(spark, sample_folder, tmp_path):
    rng = random.Random(0)
    valid_files, malformed_files = [], []
    for file in read_table(sample_folder, "landed_xml"):
        text = file["content"]
        end_tags = list(
            re.finditer("</(Order|Customer|Items|Item|SKU|Payment|Amount|Entry)>", text)
        )
        if end_tags and brute_force.parse_top_level_elements(text):
            removed_tag = rng.choice(end_tags)
            valid_files.append(file)
            malformed_files.append(
                {
                    **file,
                    "content": text[: removed_tag.start()] + text[removed_tag.end() :],
                }
            )
    repaired_df = JOBS["xml_repair_unclosed_tags"](
        spark, write_tables(tmp_path, landed_xml=malformed_files)
    )
    assert_same_rows(
        repaired_df,
        brute_force.parse_xml_record_rows(valid_files),
        ignore=["tags_closed", "value_dropped"],
    )


def test_every_quarantined_file_with_an_intact_record_is_repaired(spark, sample_folder):
    repaired, salvaged = (
        {
            (row["file_name"], row["trans_id"], row["amount"])
            for row in as_rows(JOBS[job](spark, sample_folder))
        }
        for job in ("xml_repair_unclosed_tags", "xml_salvage_records")
    )
    assert salvaged and salvaged < repaired


def test_repair_never_finds_fewer_records_than_salvage(spark, tmp_path):
    sales = [f"<Entry>{RECORD.replace('T1', f'T{n}')}</Entry>" for n in range(3)]
    malformed_fragments = ["\0\0\0", "\x1a", "&#0;", "&#x110000;", "<A b='1' b='2'/>"]
    malformed_fragments += ["]]>", "<!--", "<![CDATA[", "<?", "<²/>", "<A>"]
    files = [
        {
            "file_name": f"{index}-{position}.xml",
            "content": "".join(
                ["<SalesData>", *sales[:position], fragment, *sales[position:]]
            ),
        }
        for index, fragment in enumerate(malformed_fragments)
        for position in (1, 3)
    ]
    repaired_df = JOBS["xml_repair_unclosed_tags"](
        spark, write_tables(tmp_path, landed_xml=files)
    )
    expected = [(file["file_name"], f"T{n}") for file in files for n in range(3)]
    assert values(repaired_df, "file_name", "trans_id") == sorted(expected)


def test_repaired_sale_loads_into_fact_table_only_when_accepted(
    spark, warehouse, tmp_path
):
    content = "<SalesData><Entry><TransactionID>T1</TransactionID><Payment><Amount>5</Amount></Entry>"
    stage = write_tables(
        tmp_path / "stage", landed_xml=[{"file_name": "cut.xml", "content": content}]
    )
    for accept, expected in ((False, []), (True, [("T1", 5.0)])):
        JOBS["xml_repair_unclosed_tags"](spark, stage, warehouse.root, accept)
        fact_df = JOBS["files_to_star_schema"](spark, stage, warehouse.root)
        assert fact_df.select("transaction_id", "amount").collect() == expected
