"""Tests for license detection. All copyright holders, years and custom licenses are fictional."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from revledger.llm import queries
from revledger.llm.license_texts import get_known_licenses
from revledger.llm.licenses import scan_licenses
from tests.compare import collect_tuples, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, read_documents, generate_text

FULL_TEXTS = dict(reversed(get_known_licenses()))
MIT, BSD, APACHE = (FULL_TEXTS[name] for name in ("MIT", "BSD-3-Clause", "Apache-2.0"))
EXPECTED_BSD = "BSD-3-Clause", ["BSD-3-Clause"]
NOTICES = "// SPDX-License-Identifier: MPL-2.0\nReleased under the MIT licence!"

# The common license directory on Debian-based systems, and the SPDX identifiers of some of its files.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_TEXTS = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
}

# Each case is (text, expected whole-text license, all licenses expected in the text).
CASES = [
    (f"MIT License\n\nCopyright (c) 2031 Example Ltd\n{MIT}", "MIT", ["MIT"]),
    (
        textwrap.fill(
            MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "”"), 17
        ),
        "MIT",
        ["MIT"],
    ),
    (
        textwrap.indent(f"© Example\nAll rights reserved.\n{BSD}", " * ").replace(
            "\n", "\r\n"
        ),
        *EXPECTED_BSD,
    ),
    (
        BSD.replace("1. ", "(a) ")
        .replace("2. ", "- ")
        .replace("HOLDER OR", "OWNER OR"),
        *EXPECTED_BSD,
    ),
    (BSD.replace("are permitted", "are not permitted"), None, []),
    (
        textwrap.indent(APACHE.replace("http", "https"), "# ") + "\nprint(1)\n",
        None,
        ["Apache-2.0"],
    ),
    (f"{generate_text(1, 50_000)}\n{NOTICES}", None, ["MIT", "MPL-2.0"]),
    ("This is not released under the MIT License.", None, []),
    ("Copyright 2031 Example Ltd", None, []),
]


def test_matches_equivalent_variants_but_not_altered_terms(spark):
    result_df = scan_licenses(
        make_corpus(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    assert collect_tuples(
        result_df.orderBy("doc_id").select("whole_text_license", "licenses")
    ) == [case[1:] for case in CASES]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no folder of licence texts",
)
def test_long_licenses_match_with_optional_appendix_but_not_altered_terms(spark):
    cases = []
    for filename, spdx_id in LONG_TEXTS.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented_text = textwrap.indent(
            f"Copyright 2031 Example Ltd\n{text.upper().replace('LICENSE', 'LICENCE')}",
            "# ",
        )
        cases += [(variant, spdx_id) for variant in (text, terms, commented_text)]
        cases.append((text.replace(" not ", " also ", 1), None))
    result_df = scan_licenses(
        make_corpus(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert collect_tuples(result_df.orderBy("doc_id").select("whole_text_license")) == [
        case[1:] for case in cases
    ]


def test_edge_case_rows_with_custom_catalog(spark):
    catalog = [("House-2", "One ID."), ("House-1", "one-id"), ("Blank", "...")]
    actual = collect_tuples(scan_licenses(make_corpus(spark, EDGE_CASE_ROWS), catalog))
    assert (
        len(actual) == len(set(EDGE_CASE_ROWS)) and (1, sha256(""), None, []) in actual
    )
    assert [row for row in actual if row[3]] == [
        (5, sha256("oneid"), "House-1", ["House-1", "House-2"])
    ]


def test_query_detects_license_notices_in_sample_data(spark, larger_tables):
    result_df = queries.document_licenses(spark, larger_tables)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    notice_phrases = ("icensed under", "Released under", "All rights reserved")
    expected = {
        doc_id: any(phrase in text for phrase in notice_phrases)
        for doc_id, text in read_documents(larger_tables)
    }
    actual = {row.doc_id: bool(row.licenses) for row in result_df.collect()}
    assert actual.keys() == expected.keys() and all(
        expected[doc_id] for doc_id in actual if actual[doc_id]
    )
    # Allow some misses: a near-duplicate may have a word of its notice replaced.
    assert sum(actual.values()) >= 0.9 * sum(expected.values()) > 0


def test_empty_corpus_and_catalog(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    assert scan_licenses(make_corpus(spark, [(1, MIT)]), []).first().licenses == []
