"""Tests for license detection, using notices embedded in other text."""

import textwrap

import pytest

from offblock.llm.license_templates import TEMPLATES, Template
from offblock.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

MATCHER = LicenseMatcher()


def find_licenses(text: str) -> list[str]:
    return [finding.license for finding in MATCHER.findings(text)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    comment = textwrap.indent(textwrap.fill(template.text, 40), " * ")
    assert find_licenses(template.text) == [template.license]
    assert find_licenses(
        f"{generate_text(1, 500)}\n{comment.upper()}\n{generate_text(2, 500)}"
    ) == [template.license]


def test_detects_short_notices_regardless_of_surrounding_text():
    for seed in range(300):
        before = generate_text(seed, seed)
        between = generate_text(seed + 300, 30)
        after = generate_text(seed, seed % 9)
        text = (
            f"{before} All rights reserved. {between} Licensed under CC BY 4.0 {after}"
        )
        assert find_licenses(text) == ["all-rights-reserved", "CC-BY-4.0"]


@pytest.mark.parametrize(
    "text",
    [
        "You need a driving licence and the owner's permission.",
        "This is not released under the MIT License.",
        "under the GNU General Public License, version 7",
        "Licensed under CC BY-NC 2.5.",
        "Some rights reserved.",
        "under the old license",
    ],
)
def test_near_misses_are_not_reported(text):
    assert find_licenses(text) == []


def test_reports_missing_and_added_words():
    text = "é See: this is free, unencumbered source code released into the public domain. More."
    [finding] = MATCHER.findings(text)
    assert (finding.license, finding.missing_words, finding.added_words) == (
        "Unlicense",
        "and software",
        "source code",
    )
    assert text[finding.start : finding.end] == text.removeprefix(
        "é See: "
    ).removesuffix(". More.")
    assert finding.saved_bytes > 0


def test_reports_each_notice_occurrence_once():
    assert (
        find_licenses("All rights reserved. Under the MIT licence.\n" * 150)
        == ["all-rights-reserved", "MIT"] * 150
    )


def test_handles_edge_case_texts_and_notice_at_end_of_long_document(spark):
    notice = "Released under the MIT License. Licensed under CC BY-SA 4.0."
    texts = make_edge_case_texts() | {
        500: f"{generate_text(3, 50_000)}\n{notice}",
        None: "All rights reserved",
    }
    actual = {
        doc_id: row["licenses"]
        for doc_id, row in collect_by_doc_id(
            scan_licenses(make_documents_df(spark, texts))
        ).items()
    }
    assert actual == dict.fromkeys(texts, []) | {
        500: ["CC-BY-SA-4.0", "MIT"],
        None: ["all-rights-reserved"],
    }


def test_supports_custom_templates_and_preserves_duplicate_rows(spark):
    docs = make_documents_df(spark, [(1, "Strictly for use within the club only.")] * 2)
    actual = scan_licenses(
        docs, templates=[Template("club", "for use within the club only")], cues="club"
    )
    assert [row.licenses for row in actual.collect()] == [["club"], ["club"]]
