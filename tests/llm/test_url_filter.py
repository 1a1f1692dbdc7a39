"""Test URL filtering. All URLs and labels are synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from lendlake.llm.url_filter import UrlRule, classify_urls, label_by_terms
from tests.build import collect_sorted_rows
from tests.llm.corpus import pages

UNLABELLED = "CAST(NULL AS boolean)"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        UrlRule("allow", "org"),
        UrlRule("block", "a.org", "/es/"),
        UrlRule("block", "a.org", "/en/1"),
    ]
    cases = [
        ("HTTP://WWW.A.Org/es/X?q=/en#f", "www.a.org", "/es/X", "a.org/es/", "block"),
        ("http://a.org/en/15", "a.org", "/en/15", "a.org/en/1", "block"),
        ("http://aa.org/es/", "aa.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://a.org/ES/", "a.org", "/ES/", "org/", "allow"),
        ("http://b.org?x=/es/", "b.org", "", None, "allow"),
        ("http://a.org:80/es/", "a.org:80", "/es/", None, "allow"),
        ("x://É.borg/a\nb://c.org/", "É.borg", "/a\nb://c.org/", None, "allow"),
        ("://" + "/x" * 5000, "", "/x" * 5000, None, "allow"),
        ("a.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, case[0]) for n, case in enumerate(cases)] * 2
    classified_df = classify_urls(pages(spark, rows), expr(UNLABELLED), rules)
    expected = sorted([(n, *case[1:]) for n, case in enumerate(cases)] * 2)
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_labels_propagate_only_within_url_template(spark):
    def make_labelled_urls(host, section, label, count=12):
        slugs = enumerate("abcdefghijkl"[:count])
        return [
            (f"http://{host}/{section}/{slug}/p{n}.htm", label) for n, slug in slugs
        ]

    labelled_urls = [
        *make_labelled_urls("mixed.example", "tag", "bad"),
        *make_labelled_urls("mixed.example", "news", "good"),
        *(
            row
            for section in ("en", "de", "fr")
            for row in make_labelled_urls("farm.example", section, "bad", 4)
        ),
        ("http://tiny.example/1", "bad"),
        *make_labelled_urls("clean.example", "docs", "good") * 4,
    ]
    cases = [
        ("http://mixed.example/tag/new/p77.htm", "/tag/*/p{n}.htm", "block"),
        ("http://mixed.example/news/new/p77.htm", "/news/*/p{n}.htm", "allow"),
        ("http://mixed.example/about", "/*", "allow"),
        ("http://farm.example/it/new/p9.htm", "/*/*/p{n}.htm", "block"),
        ("http://tiny.example/2", "/{n}", "allow"),
        (
            "http://new.example/tag/0f8fad5b-d9cb-469f-a165-70867728950e",
            "/tag/{id}",
            "allow",
        ),
    ]
    rows = [(None, url, None, None, label) for url, label in labelled_urls]
    rows += [(n, case[0]) for n, case in enumerate(cases)]
    classified_df = classify_urls(pages(spark, rows), col("label") == "bad").filter(
        "page_id >= 0"
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "template", "verdict", "purity"
    )
    assert [row[1:3] for row in actual] == [case[1:] for case in cases]
    global_prior = (25 + 0.5) / (85 + 1)
    expected_purities = [(12 + global_prior) / 13, (1 + global_prior) / 2, global_prior]
    assert [row[3] for row in actual[3:]] == pytest.approx(expected_purities)


def test_distinguishes_path_branches_at_any_depth(spark):
    verdicts = {"bad": "block", "good": "allow"}
    cases = [
        ("/x" * depth + f"/{label}", label) for depth in (8, 600) for label in verdicts
    ]
    rows = []
    for n, (path, label) in enumerate(cases):
        base_url = f"http://site{n // 2}.example{path}"
        rows += [(None, f"{base_url}/{page}", None, None, label) for page in range(12)]
        rows.append((n, f"{base_url}/77"))
    classified_df = classify_urls(pages(spark, rows), col("label") == "bad").filter(
        "page_id >= 0"
    )
    expected = [
        (n, path + "/{n}", verdicts[label]) for n, (path, label) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "template", "verdict") == expected
    )


def test_label_by_terms_matches_only_whole_words(spark):
    pages_df = pages(
        spark, [(1, "http://Free-BETS.example"), (2, "http://alphabets.example"), (3,)]
    )
    labels_df = pages_df.select(
        "page_id", label_by_terms(pages_df.url, ["bets"]).alias("bad")
    )
    assert collect_sorted_rows(labels_df) == [(1, True), (2, None), (3, None)]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), expr(UNLABELLED)).collect() == []
