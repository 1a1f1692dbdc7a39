"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that line deduplication never keeps a line's first occurrence in a
low-quality document. Duplicate lines, near duplicates and benchmark contamination are then removed,
and the remaining documents are packed. Each stage takes a session, the previous stage's output, and
the directory of the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendlake.llm.decontamination import drop_contaminated
from lendlake.llm.frames import store
from lendlake.llm.line_dedup import drop_duplicate_lines
from lendlake.llm.near_duplicates import drop_near_duplicates
from lendlake.llm.quality import filter_by_quality_score
from lendlake.llm.queries import piece_manifest, quality_model, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the corpus labels."""
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that end up empty."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences and return one row per document piece."""
    return piece_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = store(stage(spark, df, sf_dir), name)
    return df
