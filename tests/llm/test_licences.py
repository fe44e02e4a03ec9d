"""Tests for licence detection on the sample corpus and on held-out examples."""

import pytest

from gemtally.llm import queries
from gemtally.llm.licences import LicenceClassifier, with_licences
from gemtally.llm.tables import DOCUMENTS
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    stored,
    generate_text,
    with_conflicting_columns,
)

LICENCE_BY_MARKER = {
    "GNU General": "GPL",
    "MIT License": "MIT",
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "all-rights-reserved",
}
# These notices are synthetic test data.
HELD_OUT_EXAMPLES = {
    "This project is licensed under the MIT license; see the file LICENSE.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "all-rights-reserved",
    "The photos are released under CC BY-NC-SA 4.0 unless noted.": "CC-BY-NC-SA",
    "Text is available under the terms of the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "The library is distributed under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    f"{generate_text(1, 80)}. Released under the Mozilla Public License. {generate_text(2, 80)}": "MPL",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "Her fishing license expired while she was at MIT.": "unknown",
    "The general public was not told about version 3.": "unknown",
    generate_text(3, 50): "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a classifier on an empty corpus so it is trained only on its built-in templates."""
    return LicenceClassifier.fit(documents(spark, []))


def test_query_detects_exactly_the_declared_licences(spark, medium_dir):
    expected = [
        (
            row["doc_id"],
            sorted(
                family
                for marker, family in LICENCE_BY_MARKER.items()
                if marker in row["text"]
            ),
        )
        for row in stored(DOCUMENTS, medium_dir)
    ]
    assert sum(bool(families) for _, families in expected) > 10
    assert collect_sorted_tuples(
        queries.licence_scan(spark, medium_dir), "doc_id", "families"
    ) == sorted(expected)


def test_classifies_held_out_examples(spark, classifier):
    rows_by_id = collect_by_id(
        with_licences(documents(spark, HELD_OUT_EXAMPLES), classifier)
    )
    assert {row.text: row.licence for row in rows_by_id.values()} == HELD_OUT_EXAMPLES


def test_finding_offsets_match_notices_in_long_text(spark, classifier):
    notices = ["Released under the MIT License.", "Tous droits réservés."]
    text = f"Ünï 🙂\n{notices[0]}\n\n{LONG_TEXT}\n{notices[1]}"
    row = collect_by_id(with_licences(documents(spark, ["first", text]), classifier))[1]
    assert [
        text[finding.start : finding.end]
        for finding in row.findings
        if finding.confirmed
    ] == notices
    assert row.families == ["MIT", "all-rights-reserved"]
    assert 0.9 < row.probability <= 1


def test_handles_edge_cases_and_empty_input(spark, classifier):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "findings",
        "licence",
    )
    actual = collect_sorted_tuples(
        with_licences(docs_df, classifier), "licence", "probability", "families"
    )
    assert actual == [("unknown", None, [])] * 2 * len(EDGE_CASE_TEXTS)
    assert with_licences(documents(spark, []), classifier).collect() == []
