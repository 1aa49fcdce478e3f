"""Test the license scanner on injected license texts and against a substring search of the sample data."""

import random
import textwrap

import pytest

from smeltery.llm.license_templates import TEMPLATES, LicenseTemplate
from smeltery.llm.licenses import LicenseScanner, scan_licenses
from smeltery.llm.queries import document_licenses, read_table
from tests.llm.support import EDGE_CASE_TEXTS, row_multiset, documents, random_words

SCANNER = LicenseScanner()
FILLER_TEXT = " ".join(random_words(random.Random(9), 400))
MIT = TEMPLATES[0].text


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_every_template_in_code_comment(template):
    comment = textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
    for text in (template.text, f"{FILLER_TEXT}\n{comment}\n{FILLER_TEXT}"):
        (finding,) = SCANNER.findings(text)
        assert (finding["license"], finding["verbatim"]) == (
            template.license,
            True,
        ) and finding["saved_bytes"] > 0


def test_reports_differences_from_template():
    modified_license = MIT.replace("free of charge", "for a fee").replace(
        "sublicense, ", ""
    )
    text = f"{FILLER_TEXT} {modified_license} {FILLER_TEXT}"
    (finding,) = SCANNER.findings(text)
    assert finding["differences"] == [
        ("free of charge", "for a fee"),
        ("sublicense", ""),
    ]
    assert (
        text[finding["start"] : finding["end"]] == modified_license.rstrip(".")
        and not finding["verbatim"]
    )


def test_ignores_incidental_license_mentions():
    prose = "She lost her driving license under the bridge; the table was reserved. Permission is hereby granted."
    assert not list(
        SCANNER.findings(
            f"{prose} It is under the GNU General Public License, version 9."
        )
    )


def test_detects_all_templates_in_one_text():
    shuffled = random.Random(10).sample(TEMPLATES, len(TEMPLATES))
    findings = SCANNER.findings("\nAlso ".join(template.text for template in shuffled))
    assert [finding["license"] for finding in findings] == [
        template.license for template in shuffled
    ]


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark):
    rows = list(
        enumerate(
            [
                f"{FILLER_TEXT * 300}\nAll rights reserved. {MIT[:-13]} All rights reserved.",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    result = scan_licenses(documents(spark, rows)).selectExpr(
        "licenses", "size(findings)"
    )
    assert row_multiset(result) == {
        (("LicenseRef-All-Rights-Reserved", "MIT"), 3): 1,
        ((), 0): len(EDGE_CASE_TEXTS),
    }


def test_custom_templates_require_matching_cue(spark):
    docs = documents(spark, [(1, "For our eyes only!")])
    custom_templates = [LicenseTemplate("Secret", "for our eyes only")]
    assert row_multiset(
        scan_licenses(docs, custom_templates, ["eyes"]), "licenses"
    ) == {(("Secret",),): 1}
    with pytest.raises(ValueError, match="cues"):
        scan_licenses(docs, custom_templates)


def test_matches_substring_search_on_sample_data(spark, sample_folder):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0-only": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = read_table(spark, sample_folder, "documents")
    rows = document_licenses(spark, sample_folder).join(docs, "doc_id").collect()
    assert [row.licenses for row in rows] == [
        [name for name in notices if notices[name] in row.text] for row in rows
    ]
    assert sum(bool(row.licenses) for row in rows) > 10
