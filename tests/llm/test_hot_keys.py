"""Joins on potentially skewed keys must be eligible for Spark's AQE skew-join optimisation."""

import re

import pytest
from pyspark.sql.functions import col

from lendlake.llm.language import identify_languages
from lendlake.llm.language_text import train_text_model
from lendlake.llm.licenses import scan_licenses
from lendlake.llm.url_filter import classify_urls
from lendlake.storage.scratch import ScratchDirectory
from tests.build import make_df
from tests.llm.corpus import pages

# Synthetic URLs and files.
PAGES = [(n, f"https://shop.example/item/{n}", "<p>ka lo mi</p>") for n in range(3)]
FILES = [
    (n, "shop", f"src/{n}.py", "# Copyright Nobody. All rights reserved.")
    for n in range(3)
]


def find_unsplittable_join_keys(plan):
    """Yield the keys of sort-merge joins whose skewed partitions AQE cannot split.

    AQE only splits a join if both sides read directly from a shuffle.
    """
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    if plan.nodeName() == "SortMergeJoin" and not all(map(is_sorted_shuffle, children)):
        yield tuple(re.findall(r"(\w+)#\d+", plan.leftKeys().mkString(",")))
    for child in children:
        yield from find_unsplittable_join_keys(child)


def is_sorted_shuffle(plan):
    return plan.nodeName() == "Sort" and plan.child().nodeName() == "Exchange"


@pytest.fixture
def unsplittable(spark, monkeypatch):
    """Disable automatic broadcast joins and yield a function that collects unsplittable join keys.

    It covers both the final DataFrame and any intermediate results saved to scratch storage.
    """
    join_keys = set()
    original_save = ScratchDirectory.save

    def inspect_plan(df):
        plan = df._jdf.queryExecution().executedPlan()
        if plan.nodeName() == "AdaptiveSparkPlan":
            join_keys.update(find_unsplittable_join_keys(plan.initialPlan()))
        return join_keys

    def inspect_and_save(scratch, df):
        inspect_plan(df)
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchDirectory, "save", inspect_and_save)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield inspect_plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)


def test_joins_on_skewed_host_are_splittable(spark, unsplittable):
    assert not unsplittable(classify_urls(pages(spark, PAGES), col("page_id") == 0))


def test_joins_on_skewed_domain_suffix_are_splittable(spark, unsplittable):
    model = train_text_model(
        make_df(spark, "lang string, text string", [("en", "ka lo")])
    )
    assert not unsplittable(identify_languages(pages(spark, PAGES), model))


def test_joins_on_skewed_header_or_directory_are_splittable(spark, unsplittable):
    files_df = make_df(
        spark, "doc_id bigint, repository string, path string, text string", FILES
    )
    per_document_keys = {("file",), ("passage", "template")}
    assert unsplittable(scan_licenses(files_df)) <= per_document_keys
