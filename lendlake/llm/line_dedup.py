"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from lendlake.llm.counts import lower_case_words
from lendlake.llm.frames import (
    select_keyed_rows,
    select_keyed_texts,
    evaluate_once,
    store,
)
from lendlake.llm.set_join import SetSimilarityJoin, SetTokenizer

# Label for lines already marked for removal.
_REMOVED_SENTINEL = -(2**63)


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `repeats`, the zero-based indices of duplicate lines, per document `key`.

    Texts are split on line feeds, and each line is tokenized into distinct lowercase words. A line
    is a duplicate if its Jaccard similarity to an earlier line reaches the threshold, even if that
    line is itself a duplicate. Lines are ordered by document id, then by position in the document.
    Lines without words never match.
    """
    with SetSimilarityJoin(
        select_keyed_texts(docs),
        SetTokenizer(lower_case_words, separator="\n"),
        threshold,
    ) as join:
        near_duplicates = _select_later_endpoints(join.first_links())
        removed_labels = near_duplicates.select(
            "id", lit(_REMOVED_SENTINEL).alias("label")
        ).distinct()
        near_duplicates = near_duplicates.union(
            _select_later_endpoints(join.links_across(removed_labels))
        )
        duplicates = near_duplicates.select("place").union(join.later_copies())
        line_indices = sort_array(collect_set(col("place.part").cast("int")))
        return store(
            duplicates.groupBy("place.key").agg(line_indices.alias("repeats")),
            "repeated-lines",
        )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each row's `doc_id`, its `text` without the `repeated_lines`, and `removed_lines`.

    Other lines are unchanged. A text becomes empty if all its lines are removed; a null text stays
    null.
    """
    return _strip_duplicate_lines(docs, threshold).select(
        "key.doc_id", "text", "removed_lines"
    )


def drop_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines in `text`, keeping all columns and dropping rows that this leaves blank."""
    became_blank = (size("removed_lines") > 0) & ~col("text").rlike(r"\S")
    row = col("row").withField("text", col("text"))
    return (
        _strip_duplicate_lines(docs, threshold)
        .filter(~became_blank)
        .select(row.alias("row"))
        .select("row.*")
    )


def _strip_duplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "repeats")
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    duplicates = repeated_lines(docs, threshold)
    text = col("row.text")
    deduplicated_text = evaluate_once(split(text, "\n"), rebuild_text)
    return (
        select_keyed_rows(docs)
        .join(duplicates, "key", "left")
        .withColumns(
            {
                "text": when(isnull("repeats"), text).otherwise(deduplicated_text),
                "removed_lines": coalesce("repeats", array()),
            }
        )
    )


def _select_later_endpoints(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "if(src_place > dst_place, src, dst) AS id",
        "greatest(src_place, dst_place) AS place",
    )
