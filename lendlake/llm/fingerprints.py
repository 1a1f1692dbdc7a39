"""Document fingerprints from closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer, here `k` consecutive UTF-8 bytes, is a closed syncmer if its first or last s-mer (`s`-byte
substring) has the smallest hash. These syncmers serve as anchors. Selection depends only on the
k-mer, so an edit changes only the anchors that overlap it, and two texts that share `2k - s - 1`
consecutive bytes always share an anchor. About `2 / (k - s + 1)` of all positions are anchors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lendlake.llm.frames import evaluate_once


@dataclass(frozen=True)
class Syncmers:
    """Column expressions for `k`-byte anchors, selected by their `s`-byte substrings."""

    k: int = 24
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: Column) -> Column:
        """Return each anchor's zero-based byte `position` and `hash`, ordered by position.

        A text too short to contain a syncmer is used as a single anchor. Empty or null text has none.
        """
        return self._per_anchor(
            text,
            lambda pos, kmer_hash: struct(
                pos.alias("position"), kmer_hash.alias("hash")
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the text's distinct anchor hashes, in order of first appearance."""
        return array_distinct(self._per_anchor(text, lambda _, kmer_hash: kmer_hash))

    def shared_spans(self, anchors: Column, other_anchors: Column) -> Column:
        """Return the spans two texts share as `start`, `other_start` and `length`, in bytes.

        A span is a run of consecutive anchors that all occur in the other text with the same shift.
        An anchor that occurs several times in the other text is matched to its first occurrence.
        """

        def build_spans(matches: Column) -> Column:
            def find_boundaries(step: int) -> Column:
                def is_boundary(match: Column, index: Column) -> Column:
                    has_same_shift = match.shift.eqNullSafe(
                        get(matches, index + step).shift
                    )
                    return match.shift.isNotNull() & ~has_same_shift

                return F.filter(matches, is_boundary)

            return zip_with(
                find_boundaries(-1),
                find_boundaries(1),
                lambda first, last: struct(
                    first.position.alias("start"),
                    (first.position + first.shift).alias("other_start"),
                    (last.position - first.position + self.k).alias("length"),
                ),
            )

        return evaluate_once(_anchor_shifts(anchors, other_anchors), build_spans)

    def _per_anchor(
        self, text: Column, map_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        def extract_anchors(data: Column) -> Column:
            starts = evaluate_once(self._inner_hashes(data), self._syncmer_starts)
            anchors = transform(
                starts,
                lambda pos: map_anchor(pos, xxhash64(substring(data, pos + 1, self.k))),
            )
            fallback = array(map_anchor(lit(0), xxhash64(data)))
            anchors = evaluate_once(
                anchors, lambda values: _default_if_empty(values, fallback)
            )
            return when(length(data) > 0, anchors).otherwise(array())

        return evaluate_once(text.cast("binary"), extract_anchors)

    def _inner_hashes(self, data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data) - self.s + 1, lit(1)))
        return transform(starts, lambda start: F.hash(substring(data, start, self.s)))

    def _syncmer_starts(self, hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_syncmer(edge_min: Column, start: Column) -> Column:
            # Right-nest the conditions so they short-circuit at the first smaller interior hash.
            conditions = [
                edge_min <= get(hashes, start + i) for i in range(1, last_offset)
            ]
            in_bounds = start + last_offset < size(hashes)
            return reduce(lambda acc, cond: cond & acc, reversed(conditions), in_bounds)

        edge_mins = transform(
            hashes, lambda x, i: least(x, get(hashes, i + last_offset))
        )
        starts = transform(
            edge_mins, lambda edge_min, i: when(is_syncmer(edge_min, i), i)
        )
        return array_compact(starts)


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return each row's `doc_id` and the `anchors` of its full text, without a shuffle."""
    return docs.select("doc_id", syncmers.anchors(col("text")).alias("anchors"))


def likeness(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    total_size = size(fingerprint) + size(other)
    return evaluate_once(
        size(array_intersect(fingerprint, other)),
        lambda overlap: coalesce(try_divide(overlap, total_size - overlap), lit(1.0)),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), " ")


def _anchor_shifts(anchors: Column, other_anchors: Column) -> Column:
    """Return each anchor's `position` and `shift` to its first match in `other_anchors`, if any."""

    def match_anchors(sorted_anchors: Column) -> Column:
        steps = array(*(lit(1 << power) for power in range(30, -1, -1)))

        def binary_search(anchor: Column) -> Column:
            def advance(lower_bound: Column, step: Column) -> Column:
                is_smaller = (
                    get(sorted_anchors, lower_bound + step - 1).hash < anchor.hash
                )
                return when(is_smaller, lower_bound + step).otherwise(lower_bound)

            def compute_shift(lower_bound: Column) -> Column:
                other = get(sorted_anchors, lower_bound)
                return when(other.hash == anchor.hash, other.position - anchor.position)

            shift = aggregate(steps, lit(0), advance, compute_shift)
            return struct(anchor.position.alias("position"), shift.alias("shift"))

        return transform(anchors, binary_search)

    keyed_by_hash = transform(
        other_anchors,
        lambda x: struct(x.hash.alias("hash"), x.position.alias("position")),
    )
    return evaluate_once(sort_array(keyed_by_hash), match_anchors)


def _default_if_empty(values: Column, default: Column) -> Column:
    return when(size(values) > 0, values).otherwise(default)
