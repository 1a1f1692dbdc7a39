"""Lookup joins that enrich a large DataFrame without row fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.operators.rows import union_by_name
from lendlake.operators.timelines import interval_contains
from lendlake.storage.scratch import materialize

# Size of the key bitmap in 64-bit words: 2 MB, regardless of key cardinality.
_BITMAP_WORDS = 1 << 18


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup with one row per key, allowing Spark to split skewed partitions.

    A lookup is usually aggregated on the join keys. Spark would reuse that shuffle for the join,
    which prevents adaptive query execution from splitting skewed partitions. Joining on a struct
    of the keys forces a separate shuffle of the lookup. The join is null-safe.
    """
    keyed_lookup = lookup.withColumn("_key", struct(*keys)).drop(*keys)
    return facts.join(keyed_lookup, struct(*keys) == col("_key"), how).drop("_key")


def interval_lookup(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point: str,
    page_size: int = 64,
) -> DataFrame:
    """Add the maximum `value` among the key's intervals containing each fact's `point`, or null.

    `intervals` has the key columns, `start`, `end` (exclusive, null if unbounded) and `value`.
    No arithmetic is done on points or bounds, so they can have any orderable type and magnitude.

    Each key's range is split into pages at a hash-based sample of its interval bounds. A fact is
    assigned to a page and compared only with that page's intervals. Keys with at most `page_size`
    intervals are not split. For larger keys, the number of split points and the page size both
    grow with the square root of the interval count, avoiding a per-key Cartesian product. Facts
    whose key is known to have no intervals are not shuffled.
    """
    start = col("start")
    end = col("end")
    page = col("_page")
    valid_intervals = intervals.filter(interval_contains(start, end, start))
    splits = materialize(_cuts(valid_intervals, keys, page_size), "page-cuts")

    # Null out bounds outside the page so that intervals spanning it aggregate to a single row.
    local_start, local_end = (
        when(page == _get_page_index(pos), pos) for pos in (start, end)
    )
    pages = (
        lookup_join(valid_intervals, splits, keys)
        .withColumn(
            "_page", explode(sequence(_get_page_index(start), _get_page_index(end)))
        )
        .withColumns({"start": local_start, "end": local_end})
        .groupBy(*keys, "_page", "start", "end")
        .agg(F.max("value").alias("value"))
        .groupBy(*keys, "_page")
        .agg(collect_list(struct("value", "start", "end")).alias("_spans"))
    )

    def contains_point(span: Column) -> Column:
        return interval_contains(
            coalesce(span["start"], point), span["end"], col(point)
        )

    candidates, unmatched = _split_by_keys(facts, valid_intervals, keys)
    paged = lookup_join(candidates, splits, keys).withColumn(
        "_page", _get_page_index(col(point))
    )
    enriched = (
        lookup_join(paged.drop("_cuts"), pages, [*keys, "_page"])
        .withColumn("value", array_max(F.filter("_spans", contains_point)["value"]))
        .drop("_page", "_spans")
    )
    return union_by_name([enriched, unmatched])


def _split_by_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches with a one-hash Bloom filter."""
    hashed = xxhash64(*[col(key).try_cast(facts.schema[key].dataType) for key in keys])
    word_index = pmod(shiftright(hashed, 6), lit(_BITMAP_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(hashed, lit(64)).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(bit_or(bit).alias("_bits"))
    joined = facts.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = zeroifnull("_bits").bitwiseAND(bit) != 0
    return joined.filter(is_set).select(facts.columns), joined.filter(~is_set).select(
        facts.columns
    )


def _cuts(intervals: DataFrame, keys: Sequence[str], page_size: int) -> DataFrame:
    counts = intervals.groupBy(*keys).count().filter(col("count") > page_size)
    sampling_modulus = ceil(sqrt(max(page_size, 1) * col("count")))
    return (
        lookup_join(intervals, counts, keys, "inner")
        .withColumn("cut", explode(array("start", "end")))
        .filter(xxhash64("cut") % sampling_modulus == 0)
        .groupBy(*keys)
        .agg(collect_set("cut").alias("_cuts"))
    )


def _get_page_index(position: Column) -> Column:
    """Count the split points at or before `position`, or all of them if it is null."""
    preceding_splits = F.filter(
        "_cuts", lambda split: position.isNull() | (split <= position)
    )
    return zeroifnull(array_size(preceding_splits))
