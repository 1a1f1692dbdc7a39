"""Queries that run the operators with production settings on a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lendlake.llm.decontamination import flag_contamination
from lendlake.llm.language import identify_document_languages, identify_languages
from lendlake.llm.language_text import train_text_model
from lendlake.llm.line_dedup import remove_repeated_lines
from lendlake.llm.near_duplicates import near_duplicate_groups
from lendlake.llm.packing import pack_documents
from lendlake.llm.pseudo_likelihood import score_pseudo_likelihood
from lendlake.llm.quality import QualityModel, score_quality, train_quality_model
from lendlake.llm.tokens import Vocabulary
from lendlake.llm.url_filter import UrlRule, classify_urls, label_by_terms
from lendlake.operators.rows import union_by_name

# Manually maintained allow and block rules, by domain and path.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Terms that label a URL as advertising, adult, gambling, pharmacy or link spam.
SPAM_TERMS = (
    "ads adserver adult porn xxx bets betting casino poker pills viagra spam".split()
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of ids whose labels are used only for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier, excluding held-out labels."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def piece_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece's position and checksum instead of its token ids."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)
    return pack_documents(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return piece_manifest(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scores = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, and report the removals for each document."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def contamination_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model of the corpus."""
    return score_pseudo_likelihood(read_table(spark, folder, "documents"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page and document using a text model trained on `lang`."""
    docs, pages = (read_table(spark, folder, name) for name in ("documents", "pages"))
    model = train_text_model(docs)
    return union_by_name(
        [identify_languages(pages, model), identify_document_languages(docs, model)]
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using a template tree labelled by the URL rules and spam terms."""
    is_spam = label_by_terms(col("url"), SPAM_TERMS)
    return classify_urls(read_table(spark, folder, "pages"), is_spam, URL_RULES)
