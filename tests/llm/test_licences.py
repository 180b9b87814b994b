"""Test licence scanning against brute-force Dice coefficients for every passage and template pair."""

from __future__ import annotations

import random
import re

import pytest

from leadsmith.llm import queries
from leadsmith.llm.licence_templates import TEMPLATES
from leadsmith.llm.licences import TemplateIndex, scan_licences
from tests.llm.corpora import sort_rows, create_documents_df, apply_random_edits, prose

MIT_TEXT = " ".join(
    max((text for licence, text in TEMPLATES if licence == "MIT"), key=len).split()
)


def words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def dice_coefficient(left: list[str], right: list[str]) -> float:
    left_bigrams = set(zip(left, left[1:]))
    right_bigrams = set(zip(right, right[1:]))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def test_detects_every_template_embedded_in_text(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{prose(rng, 30)} {text.upper()} {prose(rng, 30)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    results = sorted(scan_licences(create_documents_df(spark, rows)).collect())
    assert [row.matches for row in results] == [
        [(30, 30 + len(words(text)), name, 1)] for name, text in TEMPLATES
    ]


def test_detects_reworded_and_multiple_licences(spark):
    edited_text = apply_random_edits(random.Random(2), MIT_TEXT, 9)
    texts = [
        edited_text,
        "“Released under the MIT Licence”. All rights reserved.",
        "Under the law, rights are reserved.",
    ]
    reworded, multiple, unmatched = sorted(
        scan_licences(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert reworded.licence == "MIT"
    assert reworded.dice == pytest.approx(
        dice_coefficient(words(edited_text), words(MIT_TEXT)), abs=0.01
    )
    assert [match.licence for match in multiple.matches] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert multiple.licence == "MIT" and unmatched == (2, None, 0, [])


def test_statement_matches_only_named_licence_and_version(spark):
    statements = {
        "SPDX-License-Identifier: Proprietary": None,
        "This work is licensed under the terms of our commercial agreement.": None,
        "This work is licensed under the firm's own rules, which are nothing like the ISC License.": None,
        "Licensed under the Apache License, Version 1.1": None,
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the GNU General Public License v3.0": "GPL-3.0",
        "Offered under the terms of the MIT license": "MIT",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "CC-BY-ND-3.0",
        "See https://creativecommons.org/licenses/by-nc/2.5/ for more.": "CC-BY-NC-2.5",
    }
    results = sorted(
        scan_licences(create_documents_df(spark, list(enumerate(statements)))).collect()
    )
    assert dict(zip(statements, (row.licence for row in results))) == statements


def test_pruning_has_no_false_negatives(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    templates = [
        (f"made-up-{size}", " ".join(rng.sample(vocabulary, size)))
        for size in (4, 7, 12, 20, 30)
    ]
    reworded = (
        apply_random_edits(rng, rng.choice(templates)[1], rng.randrange(6))
        for _ in range(150)
    )
    texts = [
        " ".join([prose(rng, 3), text, *rng.sample(vocabulary, 4)]) for text in reworded
    ]
    results = sorted(
        scan_licences(
            create_documents_df(spark, list(enumerate(texts))), templates, 0.75
        ).collect()
    )
    assert 30 < sum(bool(row.matches) for row in results) < 130
    for row, doc_words in zip(results, map(words, texts)):
        passages = (
            doc_words[start:stop]
            for stop in range(len(doc_words) + 1)
            for start in range(stop - 1)
        )
        best_score = max(
            dice_coefficient(passage, words(text))
            for passage in passages
            for _, text in templates
        )
        assert bool(row.matches) == (best_score >= 0.75)
        for start, stop, licence, score in row.matches:
            assert score == pytest.approx(
                dice_coefficient(doc_words[start:stop], words(dict(templates)[licence]))
            )


def test_size_bounds_prune_candidate_templates():
    index = TemplateIndex(TEMPLATES, 0.8)
    for bigrams, licence in (index.sets[0], index.sets[-1]):
        candidates = index.candidates(set(bigrams))
        assert (bigrams, licence) in candidates and len(candidates) <= 2


def test_detects_every_licence_in_long_document(spark):
    result = scan_licences(
        create_documents_df(spark, [(1, f"Part of the bundle. {MIT_TEXT}\n" * 500)])
    ).first()
    assert [(match.licence, match.dice) for match in result.matches] == [
        ("MIT", 1)
    ] * 500


def test_edge_case_rows_have_no_licence(odd_documents, odd_rows, no_documents):
    assert sort_rows(scan_licences(odd_documents)) == sort_rows(
        (doc_id, None, 0.0, []) for doc_id, _ in odd_rows
    )
    assert scan_licences(no_documents).collect() == []
    assert scan_licences(odd_documents, templates=[]).where(
        "licence IS NULL"
    ).count() == len(odd_rows)


def test_query_detects_licences_in_sample_data(spark, sample_dir, sample_documents):
    result_pdf = (
        queries.declared_licences(spark, sample_dir).toPandas().merge(sample_documents)
    )
    assert (
        result_pdf.licence.notna().tolist()
        == result_pdf.text.str.contains("[Ll]icense|rights reserved").tolist()
    )
    assert result_pdf.licence.notna().any()
