import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.license_signatures import SIGNATURES, Evidence, Signature
from shoptrail.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, edge_case_rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl gpl-3.0",
    "under the terms of the GNU Lesser General Public License as published by the Free Software\n"
    "Foundation; either version 2.1 of the License, or (at your option) any later version.": (
        "lgpl-2.1-or-later"
    ),
    "Licensed under CC BY-NC 4.0.": "cc-by cc-by-nc-4.0",
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa-4.0",
    "Licensed under the Apache License, Version 2.0.": "apache apache-2.0",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "© 2024 Somebody. TOUS DROITS RÉSERVÉS.": "all-rights-reserved copyright-notice",
    "Submit licenses to acc by Monday; MİT license; émit license": "",
}


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 20))
def test_every_signature_match_contains_a_keyword(first, data):
    for signature in SIGNATURES[first : first + 20]:
        match = data.draw(st.from_regex(signature.pattern, fullmatch=True))
        assert set(signature.keywords) & set(match.split(" ")), signature


def test_detects_notices_and_handles_edge_cases(spark):
    rows = [*enumerate(NOTICES), (100, "cc by " * 20_000), *edge_case_rows()]
    result = scan_licenses(make_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.n_words) for row in result) == Counter(
        (doc_id, len(re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())))
        for doc_id, text in rows
    )
    assert {row.doc_id: " ".join(row.labels) for row in result if row.score > 0} == {
        **{n: labels for n, labels in enumerate(NOTICES.values()) if labels},
        100: "cc-by",
    }
    (detections,) = (row.detections for row in result if row.doc_id == 100)
    assert [detection.first_word for detection in detections] == list(
        range(0, 40_000, 2)
    )


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    signatures = [
        Signature("weak-before", ("a",), "a b", Evidence.MENTION),
        Signature("inner", ("c",), "c", Evidence.NAME),
        Signature("outer", ("c",), "b c d", Evidence.NAME),
        Signature("twin", ("c",), "b c d", Evidence.NAME),
        Signature("crossing", ("e",), "d e", Evidence.NAME),
        Signature("weak-after", ("f",), "e f", Evidence.MENTION),
        Signature("apart", ("g",), "f g", Evidence.MENTION),
        Signature("base", ("c",), "c", Evidence.MENTION, is_base=True),
        Signature("gate-closed", ("z",), "a b c d e f g", Evidence.IDENTIFIER),
    ]
    row = scan_licenses(
        make_documents_df(spark, [(1, "A b, c d e f g")]), signatures
    ).first()
    assert (row.labels, row.score) == (["apart", "base", "crossing", "outer"], 0.5)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
