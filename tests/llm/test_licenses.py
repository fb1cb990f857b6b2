"""Tests that licenses are detected anywhere in a text, with the same Dice score as a brute-force search."""

from importlib.resources import files
from itertools import combinations, pairwise

from panelkit.llm.license_templates import LicenseTemplate, standard_templates
from panelkit.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)


def _scan_texts(spark, texts, *scan_args):
    return (
        scan_licenses(documents(spark, enumerate(texts)), *scan_args)
        .orderBy("doc_id")
        .collect()
    )


def _max_dice_score(sentences, templates):
    spans = combinations(range(len(sentences) + 1), 2)
    passage_bigrams = [
        set(pairwise(" ".join(sentences[start:stop]).split())) for start, stop in spans
    ]
    template_bigrams = [set(pairwise(template.text.split())) for template in templates]
    return max(
        2 * len(a & b) / (len(a) + len(b))
        for a in passage_bigrams
        for b in template_bigrams
    )


def test_identifies_each_template_embedded_in_text(spark):
    templates = standard_templates()
    texts = [
        f"Été {make_random_text(text, 30)}.\n{text.strip().upper()}\n{make_random_text(name, 30)}"
        for name, text, _ in templates
    ]
    for row, template in zip(_scan_texts(spark, texts), templates, strict=True):
        [match] = row.matches
        assert (row.license, row.dice) == (template.license, 1.0)
        assert row.text[match.start : match.stop] == template.text.upper().strip(
            "./\n "
        )


def test_pruned_search_matches_brute_force(spark):
    templates = [
        LicenseTemplate(f"t{i}", make_random_text(i, 3 + 2 * i, vocabulary=5))
        for i in range(8)
    ]
    texts = [
        [
            make_random_text((doc_id, line), 1 + (doc_id + line) % 5, vocabulary=6)
            for line in range(8)
        ]
        for doc_id in range(300)
    ]
    expected = [_max_dice_score(sentences, templates) for sentences in texts]
    results = _scan_texts(
        spark, [". ".join(sentences) for sentences in texts], templates, 0.6
    )
    assert [row.dice for row in results] == [
        dice if dice >= 0.6 else None for dice in expected
    ]
    assert 0.6 in expected and min(expected) < 0.6


def test_detects_reworded_commented_and_multiple_licenses_in_long_text(spark):
    mit_text = next(
        template.text for template in standard_templates() if template.license == "MIT"
    )
    commented_text = mutate_text(mit_text, 0, 6).replace(", ", ",\n# ")
    [row] = _scan_texts(
        spark,
        [
            f"{make_random_text(1, 50_000)}\n{commented_text}\n{make_random_text(2, 99)}. Licenced under CC BY-SA 4.0"
        ],
    )
    assert [match.license for match in row.matches] == ["MIT", "CC-BY-SA-4.0"]
    assert 0.9 < row.matches[0].dice < 1


def test_identifies_full_truncated_and_reworded_license_files(spark):
    names = "Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0 CC0-1.0 BSD-2-Clause BSD-3-Clause".split()
    texts = []
    for name in names:
        full_text = (files("panelkit.llm") / "license_texts" / f"{name}.txt").read_text(
            "utf-8"
        )
        terms = (
            "Copyright (c) 2020 A Made-Up Holder.\nAll rights reserved.\n"
            + full_text.partition("END OF TERMS")[0]
        )
        texts += [full_text, terms, mutate_text(terms, name, len(terms) // 300)]
    assert [row.license for row in _scan_texts(spark, texts)] == [
        name for name in names for _ in range(3)
    ]


def test_inline_notice_matches_only_with_full_license_name(spark):
    expected = {
        "This code is licensed under the MIT License and comes with no warranty.": "MIT",
        "All rights reserved. Released under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: BSD-4-Clause": None,
        "SPDX-License-Identifier: MIT-0": None,
        "This work is licensed under the GNU General Public License, version 1": None,
    }
    assert [row.license for row in _scan_texts(spark, expected)] == list(
        expected.values()
    )


def test_scans_many_short_lines_of_license_words_in_linear_time(spark):
    mit_text = next(
        template.text for template in standard_templates() if template.license == "MIT"
    )
    assert _scan_texts(spark, [mit_text + "of the\n" * 30_000])[0].license == "MIT"


def test_unrelated_texts_match_no_license(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "She was released under the terms of her parole.",
        "Not all rights are reserved.",
    ]
    results = scan_licenses(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "license"
        )
    ).collect()
    assert [(row.license, row.dice, row.matches) for row in results] == [
        (None, None, [])
    ] * len(texts)
    assert preserves_conflicting_columns(results)


def test_breaks_ties_by_license_name(spark):
    assert (
        _scan_texts(
            spark,
            ["x y z"],
            [LicenseTemplate("b", "x y z"), LicenseTemplate("a", "X, Y, Z")],
        )[0].license
        == "a"
    )


def test_empty_input_returns_no_rows(spark):
    assert _scan_texts(spark, []) == []
