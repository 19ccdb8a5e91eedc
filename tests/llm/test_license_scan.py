"""Tests for license rules: base match positions, overlap resolution and keyword prefilters."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataledger.llm.license_rules import CONFIDENCE, RULES
from strataledger.llm.license_scan import scan_licenses
from tests.llm.corpus import documents, get_executed_plan
from tests.support import collect_sorted_rows

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GPLv2 or later": "gpl-2.0-or-later",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Copyright (c) 2019 Nobody. All rights reserved.": "all-rights-reserved,copyright",
    "Tous droits réservés": "all-rights-reserved",
    "This is not in the public domain.": "",
    "Eine Lizenz mit Auflagen; a general driving license.": "",
}


def reference_license_scan(doc_id: int, text: str) -> tuple:
    """Run every rule without prefiltering and resolve overlaps by comparing all pairs of matches."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    normalized = f" {' '.join(words)} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    resolved_rules = [
        rule
        for start, end, rule_index, rule in matches
        if rule.label
        and not any(
            (
                other_rule.priority > rule.priority
                and other_start < end
                and start < other_end
            )
            or (
                other_rule.priority == rule.priority
                and other_end >= end
                and (other_start, -other_end, other_index) < (start, -end, rule_index)
            )
            for other_start, other_end, other_index, other_rule in matches
        )
    ]
    base_positions = [start for start, _, _, rule in matches if rule.base]
    base_labels = {rule.label for *_, rule in matches if rule.base}
    return (
        doc_id,
        len(words),
        len(base_positions),
        min(base_positions, default=None),
        max(base_positions, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {rule.label for rule in resolved_rules})),
        max((CONFIDENCE[rule.priority] for rule in resolved_rules), default=0),
    )


def test_assigns_most_specific_labels(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert collect_sorted_rows(scanned_df, "doc_id", "labels") == list(
        enumerate(NOTICES.values())
    )


def test_random_notice_combinations_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *"MIT license Apache general public GNU not under the 2.0 MİT é_x".split(),
    ]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(fragments) + rng.choice(" \n-_\xa0 ")
                for _ in range(doc_id % 40)
            ),
        )
        for doc_id in range(400)
    ]
    scanned_df = scan_licenses(documents(spark, rows)).drop("detections")
    assert collect_sorted_rows(scanned_df) == [
        reference_license_scan(*row) for row in rows
    ]


def test_handles_edge_cases_and_long_texts(spark):
    rows = [
        (None, "mit license"),
        (1, None),
        (2, "..."),
        (3, "x Apache-License"),
        (3, "x Apache-License"),
        (4, "word " * 500_000 + "MIT License"),
        (5, "mit license " * 30_000),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows)).drop("detections")
    ) == [
        (None, 2, 1, 0, 0, "mit", "mit", 0.6),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        *[(3, 3, 1, 1, 1, "apache", "apache", 0.6)] * 2,
        (4, 500_002, 1, 500_000, 500_000, "mit", "mit", 0.6),
        (5, 60_000, 30_000, 0, 59_998, "mit", "mit", 0.6),
    ]


def test_detections_are_word_intervals_computed_without_python_udfs(spark):
    scanned_df = scan_licenses(
        documents(spark, [(1, "See the Apache License, Version 2.0")])
    )
    assert collect_sorted_rows(scanned_df, "detections") == [([(2, 7, "apache-2.0")],)]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(scanned_df))


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize("rules", [RULES[offset::8] for offset in range(8)])
@settings(deadline=None, max_examples=12, derandomize=True)
@given(st.data())
def test_every_match_contains_a_prefilter_keyword(rules, data):
    for rule in rules:
        example = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords) & set(example.split(" ")), rule
