"""License detection tests. All repositories, files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from lendlake.llm.license_templates import PROPRIETARY, TEMPLATES, UNRECOGNISED
from lendlake.llm.licenses import match_templates, scan_licenses
from tests.build import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator

COLUMNS = "doc_id bigint, repository string, path string, text string, license string, own string"


def get_longest_template(name):
    return max(
        (text for license_name, text in TEMPLATES if license_name == name), key=len
    )


def format_as_comment(text):
    return "\n".join(f" * {line}" for line in textwrap.wrap(text, 70))


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    generator = TextGenerator()
    templates = [(f"T{n}", generator.text(25)) for n in range(4)]
    passages = [generator.edited(templates[n % 4][1], n) for n in range(1, 30)]
    tokenized_texts = [
        text.split() for text in passages + [text for _, text in templates]
    ]
    term_freqs = [Counter([*tokens, *pairwise(tokens)]) for tokens in tokenized_texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {term: math.log((len(term_freqs) + 1) / n) for term, n in doc_freqs.items()}
    vectors = [
        [(1 + math.log(tf[t])) * idf[t] if t in tf else 0 for t in idf]
        for tf in term_freqs
    ]

    def cosine_similarity(left, right):
        return (
            sum(a * b for a, b in zip(left, right))
            / math.hypot(*left)
            / math.hypot(*right)
        )

    best_matches = [
        max((cosine_similarity(v, t), f"T{n}") for n, t in enumerate(vectors[-4:]))
        for v in vectors[:-4]
    ]
    passages_df = make_df(
        spark, "passage int, text string", list(enumerate(passages)) * 2
    )
    matches_df = match_templates(passages_df, templates, 0.4)
    actual = collect_sorted_rows(matches_df, "passage", "match.cosine", "match.license")
    expected = [
        (n, pytest.approx(score), name) for n, (score, name) in enumerate(best_matches)
    ]
    assert actual == [
        row for row, (score, _) in zip(expected, best_matches) if score >= 0.4
    ]
    assert 5 < len(actual) < len(passages)


def test_in_file_notice_takes_precedence_over_nearest_license_file(spark):
    prose = TextGenerator().text(20_000)
    copyright_notice = "Copyright (c) 2020 Example Authors.\nAll rights reserved."
    bsd, gpl = (
        format_as_comment(get_longest_template(name))
        for name in ("BSD-3-Clause", "GPL-2.0")
    )
    cases = [
        (
            "a",
            "LICENSE.md",
            f"{copyright_notice}\n\n{get_longest_template('MIT')}",
            "MIT",
            "license_file",
            None,
        ),
        ("a", "./src//deep/x.py", prose, "MIT", "inherited", "LICENSE.md"),
        (
            "a",
            "src/y.c",
            f"/*\n{copyright_notice}\n{bsd}\n */\n{prose}",
            "BSD-3-Clause",
            "header",
            None,
        ),
        (
            "a",
            "src/z.md",
            f"{prose}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        (
            "a",
            "src/license.py",
            "He lost his driving licence.",
            "MIT",
            "inherited",
            "LICENSE.md",
        ),
        ("a", "lib/COPYING", gpl, "GPL-2.0", "license_file", None),
        ("a", "lib/b/c/x", None, "GPL-2.0", "inherited", "lib/COPYING"),
        ("a", "library/x", "", "MIT", "inherited", "LICENSE.md"),
        ("a", "own/Licence", "Ask us first.", UNRECOGNISED, "license_file", None),
        ("a", "own/x", "x", UNRECOGNISED, "inherited", "own/Licence"),
        ("a", None, "x", None, "none", None),
        ("b", "src/x", "x", None, "none", None),
        (
            "b",
            "src/y",
            "// SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            "header",
            None,
        ),
        ("b", "src/z", copyright_notice, PROPRIETARY, "header", None),
        (None, "LICENSE", None, UNRECOGNISED, "license_file", None),
        *((None, text, text, None, "none", None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(n, *case[:3], "clash", "clash") for n, case in enumerate(cases)] * 2
    result_df = scan_licenses(make_df(spark, COLUMNS, rows))
    expected = sorted([(n, *case[3:]) for n, case in enumerate(cases)] * 2)
    assert (
        collect_sorted_rows(result_df, "doc_id", "license", "origin", "inherited_from")
        == expected
    )


def test_every_template_matches_its_own_license(spark):
    rows = [(n, str(n), "LICENSE", text) for n, (_, text) in enumerate(TEMPLATES)]
    actual = collect_sorted_rows(
        scan_licenses(make_df(spark, COLUMNS, rows)), "doc_id", "license"
    )
    assert actual == [(n, name) for n, (name, _) in enumerate(TEMPLATES)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, COLUMNS, [])).collect() == []
