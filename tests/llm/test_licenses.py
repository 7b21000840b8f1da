"""Tests for patience alignment (against brute force) and license scanning (hand-checked cases)."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packyard.llm import queries
from packyard.llm.license_templates import COMMON_TEMPLATES, Template
from packyard.llm.licenses import LicenseScanner, scan_licenses
from packyard.llm.patience import longest_increasing_subsequence, patience_align
from packyard.llm.texts import Texts
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import get_query_plan, get_sample_dir

SCANNER = LicenseScanner(COMMON_TEMPLATES, 0.8, 0.25)
MIT_NOTICE, MIT_TEXT = (template.text for template in COMMON_TEMPLATES[:2])


def find_license_matches(text, scanner=SCANNER):
    ((matches,),) = scanner.scan(Texts.of([text]))
    return [
        (name, round(coverage, 2), text[start:end])
        for name, coverage, start, end in matches
    ]


@settings(database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(permutation):
    subsequence = [
        value
        for _, value in longest_increasing_subsequence(list(enumerate(permutation)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        permutation, len(subsequence)
    )
    assert all(
        list(candidate) != sorted(candidate)
        for candidate in combinations(permutation, len(subsequence) + 1)
    )


@settings(database=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_aligns_repeated_words_between_anchors():
    pairs = patience_align("x A 1 the 2 B 3 the 4 C y".split(), "A the B the C".split())
    assert pairs == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


@settings(database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a b", "b c", "c d", "d e", "a", "c", "e", "x"]), max_size=12
    )
)
def test_word_count_prefilter_has_no_false_negatives(fragments):
    words = " ".join(fragments).split()
    template = list("abcde")
    windows = [words[n : n + 7] for n, word in enumerate(words) if word in template]
    scanner = LicenseScanner([Template("T", " ".join(template))], 0.8, 0.4)
    has_alignment = any(
        len(patience_align(window, template)) >= 4 for window in windows
    )
    assert bool(find_license_matches(" ".join(words), scanner)) == has_alignment


@pytest.mark.parametrize(
    "template", COMMON_TEMPLATES, ids=lambda template: template.license
)
def test_distinguishes_each_template_from_similar_licenses(template):
    matches = find_license_matches(
        f"The license of {generate_text(1, 50)}\n{template.text}\n{generate_text(2, 50)} under the"
    )
    assert [match[:2] for match in matches] == [(template.license, 1)]


def test_edited_license_in_code_comment_has_partial_coverage():
    edited_text = MIT_TEXT.replace("free of charge", "for free").replace(
        "AUTHORS", "GOOD PEOPLE OF ACME"
    )
    ((name, coverage, span),) = find_license_matches(
        "é\n * " + edited_text.replace("\n", "\n * ").lower()
    )
    assert (name, coverage) == ("MIT", 0.98)
    assert span.startswith("permission is") and span.endswith("in the software")


@pytest.mark.parametrize(
    "text",
    [
        "Released under the XYZ License.",
        "License MIT the under released",
        MIT_TEXT[:500],
        "All rights",
    ],
)
def test_unknown_licenses_reordered_words_and_fragments_do_not_match(text):
    assert find_license_matches(text) == []


def test_finds_repeated_notices_and_breaks_ties_by_template_order():
    assert (
        find_license_matches(f"{MIT_NOTICE} " * 3) == [("MIT", 1, MIT_NOTICE[:-1])] * 3
    )
    scanner = LicenseScanner([Template("Z", "one two"), Template("A", "one two")], 1, 0)
    assert find_license_matches("one two", scanner) == [("Z", 1, "one two")]


def test_returns_result_for_every_edge_case_row(spark):
    multi_license_row = (
        7,
        f"All rights reserved. {generate_text(1, 250_000)} Licensed under the MIT license",
    )
    result = scan_licenses(
        make_documents_df(spark, [*make_edge_case_rows(), multi_license_row])
    )
    expected = [(doc_id, None, 0.0, []) for doc_id, _ in make_edge_case_rows()]
    expected.append((7, "MIT", 0.8, ["All-Rights-Reserved", "MIT"]))
    assert sort_rows(result.drop("matches").collect()) == sort_rows(expected)
    assert "Exchange" not in get_query_plan(result)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_detects_exactly_the_sample_licenses(spark):
    source_dir = get_sample_dir("sf0.01")
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    documents = queries.read_table(spark, source_dir, "documents")
    rows = queries.license_scan(spark, source_dir).join(documents, "doc_id").collect()
    assert all(
        row.licenses
        == [name for name in license_phrases if license_phrases[name] in row.text]
        for row in rows
    )
    assert {row.license for row in rows} == {None, *license_phrases}


def test_spdx_tags_do_not_match_similar_licenses(spark):
    names = [
        "MIT",
        "GPL-2.0",
        "LGPL-2.1",
        "BSD-3-Clause",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    ]
    tags = [*names, "GPL-3.0-or-later", "Zlib"]
    texts = [
        f"// SPDX-License-Identifier: {tag}\nint main() {{ return 0; }}" for tag in tags
    ]
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [
        *([name] for name in names),
        ["GPL-3.0"],
        [],
    ]
