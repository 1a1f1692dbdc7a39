"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, zeroifnull

from lendlake.graph.components import connected_components
from lendlake.llm.frames import select_keyed_rows, select_keyed_texts, store
from lendlake.llm.set_join import SetSimilarityJoin, SetTokenizer
from lendlake.llm.words import hash_words, hash_word_ngrams
from lendlake.operators.lookups import lookup_join


class SimilarPairs(NamedTuple):
    """Equivalence class `members` (`doc_id`, `class_id`) and similarity `links` between classes."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all links underlying `near_duplicate_groups`, without pairing exact duplicates.

    Documents with identical shingle sets form one class, identified by its smallest id (nulls
    first). A link pairs a `class_id` with a later `other_class_id`. Texts without words have no
    class, and duplicate rows count as one member. Thousands of near duplicates produce millions of
    links, so prefer `near_duplicate_groups` unless the pairs are needed.
    """
    with _build_shingle_join(docs, words, threshold) as join:
        class_id = F.min("place.key")["doc_id"].alias("class_id")
        classes = join.members.groupBy("id", "check").agg(class_id)
        members = lookup_join(join.members, classes, ["id", "check"])
        links = join.all_links().selectExpr(
            "least(src_place, dst_place).key.doc_id AS class_id",
            "greatest(src_place, dst_place).key.doc_id AS other_class_id",
        )
        members = members.select("place.key.doc_id", "class_id")
        return SimilarPairs(store(members, "classes"), store(links, "class-links"))


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, distinct shingle count `n_shingles`, and `component_id`.

    A shingle is `words` consecutive ASCII-lowercased words; a shorter text is a single shingle.
    Documents are linked if the Jaccard similarity of their shingles reaches the threshold, and
    `component_id` is the smallest id in the connected component. Texts without words never link.
    """
    groups = _assign_duplicate_groups(docs, words, threshold)
    min_doc_ids = groups.groupBy("group").agg(F.min("key.doc_id").alias("smallest"))
    return (
        select_keyed_texts(docs)
        .join(lookup_join(groups, min_doc_ids, ["group"]), "key", "left")
        .select(
            "key.doc_id",
            zeroifnull("size").alias("n_shingles"),
            coalesce("smallest", "key.doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Documents without words are kept. Rows with the same id and text are deduplicated.
    """
    groups = _assign_duplicate_groups(docs, words, threshold)
    canonical_keys = groups.groupBy("group").agg(F.min("key").alias("first"))
    duplicates = lookup_join(groups, canonical_keys, ["group"]).filter("key != first")
    return (
        select_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(duplicates, "key", "left_anti")
        .select("row.*")
    )


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and the shingle count per text."""
    hashes, lengths = hash_words(pc.ascii_lower(texts))
    padding = np.where(lengths > 0, np.maximum(words - lengths, 0), 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(lengths), padding), 0)
    return hash_word_ngrams(padded, lengths + padding, words)


def _build_shingle_join(
    docs: DataFrame, words: int, threshold: float
) -> SetSimilarityJoin:
    return SetSimilarityJoin(
        select_keyed_texts(docs),
        SetTokenizer(lambda texts: hash_shingles(texts, words)),
        threshold,
    )


def _assign_duplicate_groups(
    docs: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Return the `key`, `size` and `group` of each document that has words.

    Links within an already connected component cannot change the result, so they are skipped.
    """
    with _build_shingle_join(docs, words, threshold) as join:
        components = connected_components(join.first_links())
        cross_component_links = join.links_across(components.toDF("id", "label"))
        if not cross_component_links.isEmpty():
            components = connected_components(
                cross_component_links.select("src", "dst").union(components)
            )
        groups = join.members.join(components.toDF("id", "component"), "id", "left")
        # Unlinked sets are only equal if the full hash (`id` and `check`) matches.
        group_expr = "struct(coalesce(component, id) AS id, if(isnull(component), check, 0) AS check)"
        return store(
            groups.selectExpr("place.key", "size", f"{group_expr} AS group"), "groups"
        )
