"""Language identification tests using three synthetic languages.

Two of them are too similar to distinguish from a short text alone.
"""

import pytest

from lendlake.llm.language import identify_document_languages, identify_languages
from lendlake.llm.language_text import train_text_model
from tests.build import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, pages

TEXT_GENERATORS = {
    "de": TextGenerator(1, "sch ung keit ver ge ach lich ber zu ein"),
    "es": TextGenerator(2, "la de ra co ta mi do ez ar os"),
    "fr": TextGenerator(3, "la de ra co ta mi do eau ou ai"),
}


def make_html_page(text, declared_lang=None):
    attribute = f" lang='{declared_lang}'" if declared_lang else ""
    return f"<html{attribute}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generator.text(200))
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(50)
    ]
    rows += [(None, "ignored"), ("", "ignored"), ("DE", None)]
    return train_text_model(make_df(spark, "lang string, text string", rows))


def test_fusion_outperforms_text_only_model_on_held_out_short_pages(spark, model):
    labels = [list(TEXT_GENERATORS)[n % 3] for n in range(600)]
    html_pages = [
        make_html_page(TEXT_GENERATORS[lang].text(2), None if n % 5 else lang)
        for n, lang in enumerate(labels)
    ]
    rows = [
        (n, f"http://www.site{n % 12}.example/{n}", html)
        for n, html in enumerate(html_pages)
    ]
    predictions = identify_languages(pages(spark, rows), model).collect()
    text_accuracy, fused_accuracy = (
        sum(row[column] == labels[row.page_id] for row in predictions) / 600
        for column in ("text_language", "language")
    )
    assert text_accuracy < 0.9 < 0.98 < fused_accuracy


def test_falls_back_to_weaker_signals_only_when_stronger_ones_are_missing(spark, model):
    german = TEXT_GENERATORS["de"].text(60)
    french = TEXT_GENERATORS["fr"].text(600)
    boilerplate = f"<script>{french}</script><!-- {french} --><nav>{french}</nav>"
    context_rows = [
        (100 + n, f"https://a.news.example/{n}", make_html_page(french))
        for n in range(20)
    ]
    spanish_page = make_html_page(TEXT_GENERATORS["es"].text(200), "es")
    context_rows += [(200 + n, f"https://h{n}.org/", spanish_page) for n in range(60)]
    cases = [
        ("https://a.news.example/x", make_html_page(boilerplate + german, "fr"), "de"),
        ("https://me@A.News.Example:8080", make_html_page(""), "fr"),
        ("https://b.news.example/", None, "fr"),
        ("https://new.de/", make_html_page("123"), "de"),
        ("https://new.net/", make_html_page("", "DE-at"), "de"),
        ("https://new.net/", make_html_page("", "xx"), "es"),
        (None, None, "es"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    result_df = identify_languages(pages(spark, context_rows + rows), model).filter(
        "page_id < 100"
    )
    assert collect_sorted_rows(result_df, "page_id", "language") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_document_without_text_falls_back_to_source_language(spark, model):
    rows = [
        (n, lang, TEXT_GENERATORS[lang].text(200))
        for n, lang in enumerate(["es", "fr"] * 9, 10)
    ]
    rows = [(n, f"feed-{lang}", text) for n, lang, text in rows]
    rows += [
        (1, "feed-es", None),
        (2, "feed-fr", ""),
        (3, None, TEXT_GENERATORS["de"].text(9)),
    ]
    docs_df = make_df(spark, "doc_id bigint, source string, text string", rows)
    result_df = identify_document_languages(docs_df, model).filter("doc_id < 10")
    assert collect_sorted_rows(result_df, "doc_id", "language") == [
        (1, "es"),
        (2, "fr"),
        (3, "de"),
    ]


def test_predicts_language_for_every_edge_case_page(spark, model):
    pathological_html = [
        "<script>" * 5000,
        "<" * 50_000,
        "<html " * 3000,
        make_html_page(TEXT_GENERATORS["de"].text(50_000)),
    ]
    rows = [(None, text, text) for text in EDGE_CASE_TEXTS + pathological_html] * 2
    predictions = identify_languages(pages(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert all(
        row.language in TEXT_GENERATORS and 1 / 3 <= row.confidence <= 1
        for row in predictions
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(pages(spark, []), model).collect() == []
    empty_model = train_text_model(make_df(spark, "lang string, text string", []))
    result_df = identify_languages(
        pages(spark, [(1, "http://a.de", make_html_page("ja", "de"))]), empty_model
    )
    assert collect_sorted_rows(result_df, "language", "confidence") == [("und", 1.0)]
