"""Prefix filtering for set similarity joins (Xiao et al., "Efficient similarity joins").

With tokens in a global order, rarest first, two sets that reach a Jaccard threshold must share a
token in their prefixes. An *entry* is one prefix token of one set. The filters hold for the first
token that two similar sets share, so a pair is a candidate if any of its matches passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from lendlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_runs,
    mix64,
)
from lendlake.llm.counts import TokenBatch

# `suffix` is a parity bitmap over 64 hash buckets: a bit is set if an odd number of the set's later
# tokens fall in that bucket. `crowded` flags a skewed token with too many entries for one task.
ENTRY_DTYPE = np.dtype(
    [
        ("token", "i8"),
        ("suffix", "i8"),
        ("id", "i8"),
        ("size", "i4"),
        ("position", "i4"),
        ("crowded", "?"),
    ]
)


@dataclass(frozen=True)
class SkewThresholds:
    """A token is skewed if it occurs more than `count` times or yields over `pairs` per entry.

    These thresholds only control how work is distributed. They never change which links are found.
    """

    count: int = 50_000
    pairs: float = 2.0


@dataclass(frozen=True)
class JaccardFilters:
    """Integer-arithmetic filters for a Jaccard `threshold`, on NumPy arrays or Spark columns."""

    threshold: Fraction

    def suffices(self, overlap, total_size):
        """Check whether two sets with this overlap and sum of sizes reach the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def by_length(self, one, other):
        """Apply the length filter: the overlap cannot exceed the size of either set."""
        total_size = one["size"] + other["size"]
        return self.suffices(one["size"], total_size) & self.suffices(
            other["size"], total_size
        )

    def by_position(self, one, other):
        """Apply the positional filter: tokens before the first shared one cannot overlap."""
        total_size = one["size"] + other["size"]
        left, right = (
            self.suffices(entry["size"] - entry["position"], total_size)
            for entry in (one, other)
        )
        return left & right

    def by_suffix(self, one, other, hamming_distance: Callable):
        """Apply the suffix filter: each differing parity bit implies an unshared token."""
        total_size = one["size"] + other["size"]
        distance = hamming_distance(one["suffix"], other["suffix"])
        return self.suffices(
            total_size - one["position"] - other["position"] - distance, 2 * total_size
        )

    def all_pass(self, one, other, hamming_distance: Callable):
        """Check whether two entries of a token pass the length, positional and suffix filters."""
        passes_cheap_filters = self.by_length(one, other) & self.by_position(one, other)
        return passes_cheap_filters & self.by_suffix(one, other, hamming_distance)


def build_prefix_entries(
    tokens: TokenBatch,
    counts: np.ndarray,
    threshold: Fraction,
    skew_thresholds: SkewThresholds,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return each set's `size` and 128-bit hash (`id`, `check`), all entries, and entries per set.

    A token that occurs once in the corpus occupies a prefix position but needs no entry.
    """
    # The hashes are already sorted, so a stable sort breaks ties the same way in every block.
    order = np.argsort(counts, kind="stable")
    sets = tokens.as_sets(order)
    counts = counts[order]
    sizes = sets.lengths
    offsets = lengths_to_offsets(sets.lengths)
    hashes = sets.hashes[sets.codes]
    ids, checksums = (
        sum_runs(values, sizes).view(np.int64) for values in (hashes, mix64(hashes))
    )

    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = sizes - min_overlap + 1
    token_indices = concat_ranges(offsets[:-1], prefix_lengths)
    set_indices = lengths_to_run_ids(prefix_lengths)
    is_shared = counts[sets.codes[token_indices]] > 1
    token_indices = token_indices[is_shared]
    set_indices = set_indices[is_shared]

    parities = np.bitwise_xor.accumulate(np.uint64(1) << (hashes & 63))
    entries = np.empty(len(token_indices), ENTRY_DTYPE)
    entries["token"], entries["id"], entries["size"] = (
        hashes[token_indices],
        ids[set_indices],
        sizes[set_indices],
    )
    entries["suffix"] = parities[token_indices] ^ parities[offsets[set_indices + 1] - 1]
    entries["position"] = token_indices - offsets[set_indices]
    entries["crowded"] = counts[sets.codes[token_indices]] > skew_thresholds.count
    columns = {"size": sizes, "id": ids, "check": checksums}
    return columns, entries, np.bincount(set_indices, minlength=len(sizes))


def match_entries(
    entries: np.ndarray, filters: JaccardFilters, skew_thresholds: SkewThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Self-join entries on token, returning the distinct candidate id pairs and skewed entries.

    A set with duplicate entries is paired with itself.
    """
    entries = entries.take(
        np.lexsort((entries["id"], entries["size"], entries["token"]))
    )
    is_duplicate = np.append(
        False, entries[["token", "id"]][1:] == entries[["token", "id"]][:-1]
    )
    duplicate_ids = entries["id"][is_duplicate & (entries["position"] == 0)]
    entries = entries.compress(~is_duplicate)

    matches, is_skewed = _find_candidate_matches(entries, filters, skew_thresholds)
    pairs = np.hstack(
        [np.sort(entries["id"][matches], axis=0), [duplicate_ids, duplicate_ids]]
    )
    return np.unique(pairs, axis=1), entries.compress(is_skewed)


def _find_candidate_matches(
    entries: np.ndarray, filters: JaccardFilters, skew_thresholds: SkewThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching index pairs and a skew mask for entries sorted by token and size.

    Each entry is compared with successive entries of its token until the other set is too large.
    A token is skipped as soon as it is found to be skewed.
    """
    is_group_start = np.append(True, entries["token"][1:] != entries["token"][:-1])
    token_groups = np.cumsum(is_group_start) - 1
    pair_budget = skew_thresholds.pairs * np.bincount(token_groups)
    pair_budget[entries["crowded"][is_group_start]] = -1
    columns = {
        name: entries[name].astype(np.int64) for name in ("size", "position", "suffix")
    }
    sizes = columns["size"]
    remaining = columns["size"] - columns["position"]

    def take_rows(indices: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values[indices] for name, values in columns.items()}

    left = np.arange(len(entries))
    match_chunks = [np.empty((2, 0), np.int64)]
    for step in range(1, len(entries)):
        left = left[left + step < len(entries)]
        left_groups = token_groups[left]
        can_match = filters.suffices(remaining[left], sizes[left] + sizes[left + step])
        left = left[
            can_match
            & (left_groups == token_groups[left + step])
            & (pair_budget[left_groups] >= 0)
        ]
        if not len(left):
            break
        matched = left[
            filters.all_pass(take_rows(left), take_rows(left + step), _hamming_distance)
        ]
        np.subtract.at(pair_budget, token_groups[matched], 1)
        match_chunks.append(np.stack([matched, matched + step]))

    is_skewed = (pair_budget < 0)[token_groups]
    matches = np.hstack(match_chunks)
    return matches[:, ~is_skewed[matches[0]]], is_skewed


def _hamming_distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64))
