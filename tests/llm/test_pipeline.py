"""Integration tests for the queries and the pipeline on the sample corpus."""

import os
import zlib

import duckdb
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from lendlake.definitions import build_definition_sql
from lendlake.llm import queries
from lendlake.llm.frames import store
from tests.build import collect_sorted_rows
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def table(spark, sample_dir):
    return lambda name: queries.read_table(spark, sample_dir, name)


def test_quality_predictions_match_held_out_labels(spark, sample_dir, table):
    scored_rows = (
        queries.quality_scores(spark, sample_dir)
        .join(table("labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    is_correct = [row.predicted == row.quality for row in scored_rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, table, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    table("labels").withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table("documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_rows, flipped_rows = (
        collect_sorted_rows(queries.quality_scores(spark, str(path)))
        for path in (sample_dir, tmp_path)
    )
    assert [row[2] for row in original_rows] == pytest.approx(
        [row[2] for row in flipped_rows]
    )


def test_near_duplicate_components_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            build_definition_sql("near_duplicate_components")
        ).to_arrow_table()
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, table, monkeypatch
):
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: stage_outputs.setdefault(name, store(df, name)),
    )
    packed_df = corpus_pipeline.run(spark, sample_dir)
    stage_dfs = [table("documents"), *list(stage_outputs.values())[:-1]]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs)
    raw, high_quality, line_deduped, doc_deduped, decontaminated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert (
        raw.keys()
        > high_quality.keys()
        > line_deduped.keys()
        >= doc_deduped.keys()
        > decontaminated.keys()
    )

    positive_ids = {
        n
        for (n,) in collect_sorted_rows(table("labels").filter("quality = 1"), "doc_id")
    }
    assert len(positive_ids - high_quality.keys()) <= len(positive_ids) // 100
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    items = [item for (item,) in collect_sorted_rows(table("benchmark"), "text")]
    assert not [
        text for text in decontaminated.values() if any(item in text for item in items)
    ]
    assert len(decontaminated) > 0.9 * len(doc_deduped)
    assert collect_sorted_rows(packed_df.filter("start = 0"), "doc_id") == [
        (n,) for n in decontaminated
    ]
