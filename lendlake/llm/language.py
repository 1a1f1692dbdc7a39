"""Identify the language of web pages by Bayesian fusion of text, HTML and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two terms are estimated from the input pages by summing their text-based probabilities
(soft votes). Priors are smoothed hierarchically: host towards domain, domain towards suffix, and
suffix towards the crawl-wide and country priors. Each level excludes the votes of the level below
to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from lendlake.llm.frames import evaluate_once, store
from lendlake.llm.language_text import TextModel
from lendlake.llm.urls import extract_host
from lendlake.operators.lookups import lookup_join

# Country-code TLDs, keyed by the language that most of their sites use.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Prior probability that a country suffix or a declared language is correct.
_PRIOR_CONFIDENCE = 0.8

_INVISIBLE_HTML_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_MARKUP_PATTERN = r"(?is)<(nav|footer|aside)\b.{0,20000}?</\1\s*>|<[^<>]*>|&#?\w{1,32};"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
# The last two labels of a host, or three under a country's second-level domains such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]*\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict `language` and `confidence` for each row of `page_id`, `url` and `html`.

    `text_language`, `declared_language` and `host_language` hold the prediction of each signal.
    Missing evidence is skipped: a page without text is classified by its markup and host, and one
    without a URL uses the crawl-wide prior. A declared language that the model does not support is
    ignored. Ties are broken alphabetically, and duplicate rows are counted separately.
    `smoothing` is the weight of the parent level's prior, as a pseudo-count of pages.
    """
    host = regexp_replace(extract_host(col("url")), r"^.*@|\.?(:\d*)?$", "")
    declared = lower(regexp_extract("html", _HTML_LANG_PATTERN, 1))
    evidence = pages.select(
        "page_id",
        host.alias("host"),
        when(declared.isin(*model.languages), declared).otherwise("").alias("declared"),
        model.log_likelihoods(extract_visible_text(col("html"))).alias("text"),
    )
    return _combine_evidence(evidence, "page_id", model.languages, smoothing)


def identify_document_languages(
    docs: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict languages for rows of `doc_id`, `source` and plain `text`, using source as host."""
    evidence = docs.select(
        "doc_id",
        coalesce("source", lit("")).alias("host"),
        lit("").alias("declared"),
        model.log_likelihoods(col("text")).alias("text"),
    )
    return _combine_evidence(evidence, "doc_id", model.languages, smoothing)


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, navigation boilerplate, tags and entities from HTML."""
    return regexp_replace(
        regexp_replace(html, _INVISIBLE_HTML_PATTERN, " "), _MARKUP_PATTERN, " "
    )


def _combine_evidence(
    evidence: DataFrame, id_col: str, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Combine each row's `text` likelihoods with its `declared` language and its `host` prior."""
    domain = regexp_extract("host", _DOMAIN_PATTERN, 1)
    suffix = substring_index("host", ".", -1)
    evidence = store(
        evidence.withColumns({"domain": domain, "suffix": suffix}), "evidence"
    )
    has_text = array_min("text") < 0
    zeros = array_repeat(lit(0.0), len(languages))
    evidence = evidence.withColumn(
        "votes", when(has_text, _softmax("text")).otherwise(zeros)
    )
    sites = _sum_votes_by(
        evidence, ["suffix", "domain", "host", "declared"], len(languages)
    )
    sites = _compute_site_evidence(store(sites, "site-votes"), languages, smoothing)

    has_host = col("host") != ""
    host_prior = _smooth_votes(
        col("host_votes"), col("votes"), col("domain_prior"), smoothing
    )
    context_log_probs = zip_with(
        "prior", "declaration", lambda prior, likelihood: log(prior * likelihood)
    )
    return (
        evidence.join(sites, ["host", "declared"])
        .withColumn("prior", when(has_host, host_prior).otherwise(col("domain_prior")))
        .withColumn(
            "fused",
            zip_with("text", context_log_probs, lambda text, context: text + context),
        )
        .select(
            id_col,
            _most_likely_language("fused", languages).alias("language"),
            array_max(_softmax("fused")).alias("confidence"),
            when(has_text, _most_likely_language("text", languages)).alias(
                "text_language"
            ),
            nullif("declared", lit("")).alias("declared_language"),
            _most_likely_language("prior", languages).alias("host_language"),
            "host",
        )
    )


def _compute_site_evidence(
    sites: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Compute `host_votes`, `domain_prior` and `declaration` per `host` and `declared` language."""
    num_languages = len(languages)
    # Safe to collect: at most one row per model language, plus one for no declaration.
    votes_by_declared = dict(
        _sum_votes_by(sites, ["declared"], num_languages).collect()
    )
    totals = [
        sum(votes[i] for votes in votes_by_declared.values()) + 1
        for i in range(num_languages)
    ]
    crawl_prior = [total / sum(totals) for total in totals]

    joined = sites.drop("votes")
    for join_keys in (["suffix"], ["suffix", "domain"], ["host"]):
        votes = _sum_votes_by(sites, join_keys, num_languages).withColumnRenamed(
            "votes", f"{join_keys[-1]}_votes"
        )
        joined = lookup_join(joined, votes, join_keys)
    country_prior = _country_prior(languages, crawl_prior)
    suffix, domain, host = (
        col(f"{level}_votes") for level in ("suffix", "domain", "host")
    )
    return joined.select(
        "host",
        "declared",
        "host_votes",
        _smooth_votes(
            domain,
            host,
            _smooth_votes(suffix, domain, country_prior, smoothing),
            smoothing,
        ).alias("domain_prior"),
        _declaration_likelihoods(votes_by_declared, languages, smoothing).alias(
            "declaration"
        ),
    )


def _country_prior(languages: Sequence[str], crawl_prior: list[float]) -> Column:
    """Return the crawl prior, weighted towards the country's language if `suffix` is a ccTLD."""
    country_priors = [
        when(
            col("suffix").isin(*COUNTRY_SUFFIXES[country_language]),
            lit(
                [
                    _PRIOR_CONFIDENCE * (language == country_language)
                    + (1 - _PRIOR_CONFIDENCE) * prob
                    for language, prob in zip(languages, crawl_prior)
                ]
            ),
        )
        for country_language in languages
        if country_language in COUNTRY_SUFFIXES
    ]
    return coalesce(*country_priors, lit(crawl_prior))


def _declaration_likelihoods(
    votes_by_declared: dict[str, list[float]],
    languages: Sequence[str],
    smoothing: float,
) -> Column:
    """Return P(`declared` | language) for each language, or all ones if none is declared."""
    num_languages = len(languages)
    observed = np.array(
        [
            votes_by_declared.get(declared, [0.0] * num_languages)
            for declared in languages
        ]
    )
    expected = (
        _PRIOR_CONFIDENCE * np.eye(num_languages)
        + (1 - _PRIOR_CONFIDENCE) / num_languages
    )
    likelihoods = (observed + smoothing * expected) / (observed.sum(axis=0) + smoothing)
    row_index = array_position(lit(list(languages)), col("declared")).cast("int")
    return get(lit([[1.0] * num_languages, *likelihoods.tolist()]), row_index)


def _sum_votes_by(
    df: DataFrame, group_keys: list[str], num_languages: int
) -> DataFrame:
    sums = array(*(F.sum(get("votes", i)) for i in range(num_languages)))
    return df.groupBy(*group_keys).agg(sums.alias("votes"))


def _smooth_votes(
    votes: Column, excluded_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Subtract `excluded_votes`, add `parent_prior` weighted by `smoothing`, and normalize."""
    other_votes = zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(
            other_votes,
            parent_prior,
            lambda observed, prob: observed + smoothing * prob,
        )
    )


def _softmax(logits_col: str) -> Column:
    return _normalize_weights(
        transform(logits_col, lambda logit: exp(logit - array_max(logits_col)))
    )


def _normalize_weights(weights: Column) -> Column:
    return evaluate_once(
        weights,
        lambda values: aggregate(
            values,
            lit(0.0),
            lambda total, value: total + value,
            lambda total: transform(values, lambda value: value / total),
        ),
    )


def _most_likely_language(scores_col: str, languages: Sequence[str]) -> Column:
    best_position = array_position(scores_col, array_max(scores_col)).cast("int")
    return element_at(lit(list(languages)), best_position)
