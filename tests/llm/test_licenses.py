"""Test license scans against naive word matching, and license expressions against hand-computed results."""

from __future__ import annotations

import random
import re

import pytest

from stocklens.llm.license_expressions import evaluate
from stocklens.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.mark.parametrize(
    ("expression", "restriction", "licenses"),
    [
        ("MIT", 0.1, ["mit"]),
        ("GPL-2.0+ OR MIT", 0.1, ["mit"]),
        ("MIT or Apache-2.0 and GPL-3.0-or-later", 0.1, ["mit"]),
        ("(MIT OR Apache-2.0) AND GPL-3.0-only", 0.7, ["gpl", "mit"]),
        ("MPL-2.0 AND GPL-2.0 WITH Classpath-exception-2.0", 0.49, ["gpl", "mpl"]),
        ("((CC0-1.0)) AND (CC-BY-NC-4.0 OR LGPL-2.1)", 0.5, ["lgpl", "public-domain"]),
        ("BSD-3-Clause. See the file", 0.1, ["bsd"]),
        ("MIT) -->", 0.1, ["mit"]),
        *(
            (invalid, 0.95, ["unknown"])
            for invalid in (
                "",
                "LicenseRef-Own",
                "mitigated",
                "MIT AND",
                "(MIT",
                "OR MIT",
                "()",
            )
        ),
    ],
)
def test_evaluates_license_expressions(expression, restriction, licenses):
    assert evaluate(expression) == (pytest.approx(restriction), licenses)


def test_finds_all_occurrences_of_notice_phrases(spark):
    rng = random.Random(1)
    fragments = [
        *NOTICES,
        "CC",
        "By",
        "general public",
        "écc",
        "by€",
        "ALL\nRights",
        "reserved",
        "licenses",
    ]
    separators = [" ", "-", "_, ", "", "\x00"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(30))
        for _ in range(50)
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "notices", "n_words")
    ).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row.text or "").encode().lower().decode(),
        )
        expected = [
            (start, " ".join(phrase))
            for phrase in map(str.split, NOTICES)
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        assert (row.n_words, sorted((hit.word, hit.phrase) for hit in row.notices)) == (
            len(words),
            sorted(expected),
        )


def test_uses_most_restrictive_match_ignoring_nested_matches(spark):
    texts = [
        "Under the GNU Lesser General Public License.",
        "é /* SPDX-License-Identifier: (GPL-2.0 OR MIT) */ SPDX-License-Identifier: MPL-2.0\nOR nothing",
        "MIT License. All rights reserved. spdx-license-identifier",
        None,
    ]
    scanned = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.restriction, row.licenses) for row in scanned] == [
        (0.5, ["gpl", "lgpl"]),
        (0.4, ["mit", "mpl"]),
        (1.0, ["mit", "reserved", "unknown"]),
        (0.0, []),
    ]
    assert [(tag.word, tag.expression) for tag in scanned[1].tags] == [
        (1, "(GPL-2.0 OR MIT)"),
        (9, "MPL-2.0"),
    ]


def test_empty_table_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scores_notices_separately_only_outside_spdx_tags(spark):
    restrictions = {
        "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0": 0.1,
        "SPDX-License-Identifier: (CC-BY-SA-4.0 OR CC-BY-NC) OR MIT": 0.1,
        "SPDX-License-Identifier: MIT AND CC-BY-NC-4.0": 0.9,
        "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0 pictures CC BY-SA": 0.6,
        "SPDX-License-Identifier: (MIT all rights reserved": 1.0,
    }
    scanned = scan_licenses(documents(spark, list(enumerate(restrictions)))).collect()
    assert {row.text: row.restriction for row in scanned} == restrictions
