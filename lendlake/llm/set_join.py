"""An exact Jaccard similarity self-join of texts or their lines, using prefix filtering.

Prefix entries are packed, shuffled into buckets by token and matched within each bucket. Each
candidate pair that passes the filters is verified once against the full token sets.

A cluster of near-duplicates would produce a quadratic number of pairs. Its tokens are *skewed*
(flagged `crowded`) and are joined in two passes instead. `first_links` compares each of their sets
with just two hub sets. From these links, the caller labels sets that need no comparison with each
other, and `links_across` finds all remaining links between labels. Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    size,
    struct,
    xxhash64,
)

from lendlake.llm.arrays import (
    to_blobs,
    to_list_array,
    from_blobs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from lendlake.llm.bloom import BloomFilter
from lendlake.llm.counts import (
    Tokenizer,
    TokenBatch,
    choose_block_count,
    estimate_corpus_bytes,
    map_with_counts,
)
from lendlake.llm.frames import stored_briefly, build_keyed_schema
from lendlake.llm.prefix_filter import (
    ENTRY_DTYPE,
    SkewThresholds,
    JaccardFilters,
    match_entries,
    build_prefix_entries,
)
from lendlake.llm.words import split_batches, coalesce_batches
from lendlake.operators.lookups import lookup_join

_SET_COLUMNS = ("id", "size", "position", "suffix")
_MATCHES_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("src", "dst", "token", *_SET_COLUMNS)
)


@dataclass(frozen=True)
class SetTokenizer:
    """Splits texts on an optional `separator` and tokenizes each part as a separate set."""

    tokenize: Tokenizer
    separator: str | None = None

    def parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return the flattened parts and the part count per text."""
        if self.separator is None:
            return texts, np.ones(len(texts), np.int64)
        part_lists = pc.split_pattern(texts.fill_null(""), self.separator)
        return part_lists.flatten(), pc.list_value_length(part_lists).to_numpy()

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize every part of the texts."""
        return self.tokenize(self.parts(texts)[0])


class SetSimilarityJoin(ExitStack):
    """A prefix-filtered self-join on the token sets of `texts` (columns `key` and `text`).

    `members` holds the `place` (`key` and `part`), `size`, `id` and `check` of each non-empty set.
    Identical sets share an `id` and `check`, and count as one set in links. A link holds the ids
    `src` and `dst`, and their first occurrences `src_place` and `dst_place`. Use the join as a
    context manager to release the storage behind all these DataFrames on exit.
    """

    def __init__(
        self,
        texts: DataFrame,
        tokenizer: SetTokenizer,
        threshold: float,
        skew_thresholds: SkewThresholds = SkewThresholds(),
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        super().__init__()
        self._filters = filters = JaccardFilters(
            Fraction(threshold).limit_denominator(10_000)
        )
        num_blocks = choose_block_count(texts, estimate_corpus_bytes(texts))
        prefixes = self._keep(
            _build_prefixes(texts, num_blocks, tokenizer, filters, skew_thresholds),
            "prefixes",
        )
        self.members = prefixes.selectExpr(
            "struct(key, part) AS place", "size", "id", "check"
        )

        matches = self._keep(
            _match_prefixes(prefixes, num_blocks, filters, skew_thresholds), "matches"
        )
        self._matched = self._keep(
            _filter_matched_rows(matches, self.members), "matched-sets"
        )
        first_occurrences = self._matched.groupBy("id", "check").agg(
            F.min("place").alias("first")
        )
        self._firsts = self._keep(first_occurrences, "first-places")

        matches = matches.filter("token IS NOT NULL OR src != dst")
        candidate_sets = self._keep(
            _filter_matched_rows(matches, self._firsts), "compared-sets"
        )
        self._whole = self._keep(
            _build_full_sets(texts, candidate_sets, tokenizer), "whole-sets"
        )
        self._crowded = matches.filter("token IS NOT NULL").select(
            "token", *_SET_COLUMNS
        )
        non_skewed_pairs = matches.filter("token IS NULL").select("src", "dst")
        self._first_pairs = self._keep(
            non_skewed_pairs.union(self._hub_pairs()).distinct(), "candidates"
        )

    def later_copies(self) -> DataFrame:
        """Return the `place` of each set that is an exact duplicate of an earlier one."""
        occurrences = self._matched.join(self._firsts, ["id", "check"])
        return occurrences.filter("place != first").select("place")

    def all_links(self) -> DataFrame:
        """Return every link between two distinct sets exactly once."""
        empty_labels = self.members.selectExpr("id", "id AS label").limit(0)
        return self.first_links().union(self.links_across(empty_labels))

    def first_links(self) -> DataFrame:
        """Return all links found via non-skewed tokens, plus links to the hubs of skewed tokens."""
        return self._verified(self._first_pairs)

    def links_across(self, labels: DataFrame) -> DataFrame:
        """Return the links omitted by `first_links` that connect sets with different labels.

        `labels` maps a set's `id` to a `label`. Unlabelled sets use their own id as the label.
        """
        entries = self._crowded.distinct().join(labels, "id", "left")
        label = coalesce("label", "id").alias("label")
        entries = entries.select("token", label, struct(*_SET_COLUMNS).alias("set"))
        # Ids are hashes, so a token's smallest label most likely belongs to its largest group.
        majority_labels = (
            entries.groupBy("token")
            .agg(F.min("label").alias("majority"), F.max("label").alias("last"))
            .filter("majority != last")
        )
        mixed_entries = lookup_join(entries, majority_labels, ["token"], "inner")
        mixed_entries = mixed_entries.select(
            *entries.columns, expr("label = majority AS inside")
        )
        mixed_entries = self._keep(mixed_entries, "mixed-entries")
        # Every cross-label pair includes a minority entry, so avoid self-joining the majority group.
        minority_entries = mixed_entries.filter("NOT inside").selectExpr(
            "token", "label AS own", "set AS other"
        )
        matches = mixed_entries.join(minority_entries, "token").filter("label < own")
        return self._verified(self._passing(matches).subtract(self._first_pairs))

    def _hub_pairs(self) -> DataFrame:
        """Pair sets with a token's hubs: its earliest set and the set with the fewest rarer tokens."""
        entries = self._crowded.select(
            "token", "id", "position", struct(*_SET_COLUMNS).alias("set")
        )
        hub_exprs = [
            F.min(struct(order_col, "set"))["set"]
            for order_col in ("place", "position")
        ]
        hubs = (
            entries.join(self._whole.select("id", "place"), "id")
            .groupBy("token")
            .agg(array_distinct(array(*hub_exprs)).alias("hubs"))
        )
        matches = lookup_join(entries, hubs, ["token"]).withColumn(
            "other", explode("hubs")
        )
        return self._passing(matches)

    def _passing(self, matches: DataFrame) -> DataFrame:
        left, right = col("set"), col("other")
        candidates = matches.filter(
            self._filters.all_pass(left, right, _hamming_distance)
        )
        endpoints = least(left.id, right.id).alias("src"), greatest(
            left.id, right.id
        ).alias("dst")
        return candidates.filter(left.id != right.id).select(*endpoints)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for endpoint in ("src", "dst"):
            pairs = pairs.join(
                self._whole.toDF(endpoint, f"{endpoint}_place", f"{endpoint}_tokens"),
                endpoint,
            )
        overlap = size(array_intersect("src_tokens", "dst_tokens")).cast("long")
        total_size = size("src_tokens").cast("long") + size("dst_tokens")
        links = pairs.filter(self._filters.suffices(overlap, total_size))
        return self._keep(links.select("src", "dst", "src_place", "dst_place"), "links")

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        return self.enter_context(stored_briefly(df, label))


def _build_prefixes(
    texts: DataFrame,
    num_blocks: int,
    tokenizer: SetTokenizer,
    filters: JaccardFilters,
    skew_thresholds: SkewThresholds,
) -> DataFrame:
    def build_block_prefixes(
        block: pa.Table, tokens: TokenBatch, counts: np.ndarray
    ) -> pa.Table:
        columns, entries, lengths = build_prefix_entries(
            tokens, counts, filters.threshold, skew_thresholds
        )
        _, part_counts = tokenizer.parts(block["text"].combine_chunks())
        locations = {
            "key": block["key"].take(lengths_to_run_ids(part_counts)),
            "part": concat_ranges(0 * part_counts, part_counts),
        }
        table = pa.table(
            {**locations, **columns, "entries": to_blobs(entries, lengths)}
        )
        return table.filter(columns["size"] > 0)

    schema = build_keyed_schema(
        texts, "part long, size long, id long, check long, entries binary"
    )
    # The counts are only used to order tokens, so 32-bit hashes are sufficient.
    return map_with_counts(
        texts,
        num_blocks,
        tokenizer.tokens,
        build_block_prefixes,
        schema,
        hash_type=np.uint32,
    )


def _match_prefixes(
    prefixes: DataFrame,
    num_buckets: int,
    filters: JaccardFilters,
    skew_thresholds: SkewThresholds,
) -> DataFrame:
    """Return candidate pairs, self-pairs for duplicated sets, and entries for each skewed `token`."""

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(split_batches(batches, "entries")):
            # Two copies of a set are enough to detect that it is duplicated.
            batch = batch.take(_first_two_indices_per_id(batch["id"].to_numpy()))
            entries, _ = from_blobs(batch["entries"], ENTRY_DTYPE)
            # Entries already flagged as skewed only pass through, so bucket by id to spread the load.
            bucket_ids = (
                np.where(entries["crowded"], entries["id"], entries["token"])
                % num_buckets
            )
            unique_buckets, lengths = np.unique(bucket_ids, return_counts=True)
            packed = to_blobs(entries.take(np.argsort(bucket_ids)), lengths)
            yield pa.record_batch({"bucket": unique_buckets, "entries": packed})

    def match_bucket(bucket: pa.Table) -> pa.Table:
        pairs, skewed_entries = match_entries(
            from_blobs(bucket["entries"], ENTRY_DTYPE)[0], filters, skew_thresholds
        )
        tables = [
            _MATCHES_SCHEMA.empty_table(),
            pa.table({"src": pairs[0], "dst": pairs[1]}),
            pa.table(
                {
                    name: skewed_entries[name].astype(np.int64)
                    for name in ("token", *_SET_COLUMNS)
                }
            ),
        ]
        return pa.concat_tables(tables, promote_options="default")

    return (
        prefixes.select("id", "entries")
        .mapInArrow(bucket_entries, "bucket long, entries binary")
        .groupBy("bucket")
        .applyInArrow(
            match_bucket, ", ".join(f"{name} long" for name in _MATCHES_SCHEMA.names)
        )
    )


def _filter_matched_rows(matches: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `id` appears in any match."""
    ids = explode(array_compact(array("src", "dst", "id"))).alias("id")
    return df.join(matches.select(ids), "id", "left_semi")


def _first_two_indices_per_id(ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    return np.append(order[:2], order[2:][ids[order[2:]] != ids[order[:-2]]])


def _build_full_sets(
    texts: DataFrame, first_occurrences: DataFrame, tokenizer: SetTokenizer
) -> DataFrame:
    """Return the `id`, first `place` and `tokens` of the requested sets.

    Only these sets are rebuilt, because storing all of them would take more space than the texts.
    """

    def rebuild_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            parts, part_counts = tokenizer.parts(batch["text"])
            row_indices = lengths_to_run_ids(
                pc.list_value_length(batch["wanted"]).to_numpy()
            )
            part_indices, ids = batch["wanted"].flatten().flatten()
            selected_parts = parts.take(
                lengths_to_offsets(part_counts)[row_indices] + part_indices.to_numpy()
            )
            token_sets = TokenBatch.of(selected_parts, tokenizer.tokenize).as_sets()
            tokens = to_list_array(
                token_sets.hashes[token_sets.codes].view(np.int64), token_sets.lengths
            )
            keys = batch["key"].take(row_indices)
            yield pa.record_batch(
                {"key": keys, "part": part_indices, "id": ids, "tokens": tokens}
            )

    parts_and_ids = collect_list(struct("first.part", "id"))
    requested_parts = first_occurrences.groupBy("first.key").agg(
        parts_and_ids.alias("wanted")
    )
    bloom_filter = BloomFilter.of(
        first_occurrences, xxhash64("first.key"), bits_per_row=8
    )
    return (
        texts.filter(bloom_filter.passes(xxhash64("key")))
        .join(requested_parts, "key")
        .dropDuplicates(["key"])
        .mapInArrow(
            rebuild_sets,
            build_keyed_schema(texts, "part long, id long, tokens array<long>"),
        )
        .selectExpr("id", "struct(key, part) AS place", "tokens")
    )


def _hamming_distance(one: Column, other: Column) -> Column:
    return bit_count(one.bitwiseXOR(other))
