"""Operators for slowly changing state at daily grain.

A *timeline* has key columns, a `day` and any other columns, with at most one row per key and day.
A *validity interval* is a timeline row plus its `next_update_day`, null on a key's last row.

Inputs are already aggregated to daily grain, so a plain per-key window is safe regardless of a
key's event count. Timelines are merged while still sparse and expanded to daily rows last, which
avoids shuffling the largest DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.operators.rows import union_by_name
from lendlake.storage.scratch import materialize

# Number of daily rows that a single task can sort or group in memory.
DAYS_PER_TASK = 1_000_000
_FEWEST_READS, _MOST_READS = 8, 64


def day_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by day."""
    return Window.partitionBy(*keys).orderBy("day")


def so_far(keys: Sequence[str]) -> WindowSpec:
    """Return a cumulative per-key window that includes the current row, for running totals."""
    return day_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_rows_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window over all rows before the current row."""
    return day_ordered_window(keys).rowsBetween(Window.unboundedPreceding, -1)


def trailing_days_window(
    keys: Sequence[str], max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Return a per-key window from `max_lag` to `min_lag` calendar days before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("day"))
        .rangeBetween(-max_lag, -min_lag)
    )


def with_next_update(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a timeline to validity intervals by adding `next_update_day`."""
    return timeline.withColumn(
        "next_update_day", lead("day").over(day_ordered_window(keys))
    )


def interval_contains(start: Column, end: Column, point: Column) -> Column:
    """Check whether `start <= point < end`, treating a null end as unbounded."""
    return (start <= point) & (end.isNull() | (point < end))


def merge_timelines(
    keys: Sequence[str],
    *,
    spread_by: str | None = None,
    tasks: int | None = None,
    **timelines: DataFrame,
) -> DataFrame:
    """Merge timelines into validity intervals during which none of them changes.

    Each timeline becomes a struct column of the same name holding its latest row, including that
    row's `day`, or null before its first row. Whole rows are forward-filled, so a value updated to
    null stays null instead of reverting to an older value. Requires one shuffle and one sort.

    `spread_by` is a key column to repartition by, so later aggregations on it avoid a shuffle.
    `tasks` sets the partition count, for intervals that will be expanded to many more rows.
    """
    changes = union_by_name(
        timeline.select(*keys, "day", _build_state_struct(timeline, keys).alias(name))
        for name, timeline in timelines.items()
    )
    if spread_by:
        changes = (
            changes.repartition(tasks, spread_by)
            if tasks
            else changes.repartition(spread_by)
        )
    filled_cols = {
        name: last(name, ignorenulls=True).over(so_far(keys)) for name in timelines
    }
    intervals = with_next_update(changes.withColumns(filled_cols), keys)
    is_superseded = coalesce(col("next_update_day") == col("day"), lit(False))
    return intervals.filter(~is_superseded)


def asof_join(
    spine: DataFrame, keys: Sequence[str], **timelines: DataFrame
) -> DataFrame:
    """Join each row of the `spine` timeline to every timeline's latest row as of that day."""
    merged = merge_timelines(keys, spine=spine, **timelines)
    is_spine_row = col("spine").isNotNull() & col("spine.day").eqNullSafe(col("day"))
    return merged.filter(is_spine_row).select(*keys, "spine.*", *timelines)


def resolve_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert date intervals that may have overlaps or gaps into a timeline of `value`.

    `intervals` has the key columns, `start`, `end` (exclusive, null if unbounded) and `value`.
    Overlaps resolve to the maximum value and gaps to null. The timeline has a row for each day
    on which an interval starts or ends.
    """
    grouped = (
        compact_intervals(intervals, keys)
        .groupBy(*keys)
        .agg(
            collect_list(struct("value", "start", "end")).alias("spans"),
            collect_list(when(col("opens"), col("start"))).alias("starts"),
            collect_list(when(col("closes"), col("end"))).alias("ends"),
        )
    )

    def build_row(day: Column) -> Column:
        return struct(
            day.alias("day"), max_covering_value(col("spans"), day).alias("value")
        )

    return grouped.select(
        *keys, inline(transform(array_union("starts", "ends"), build_row))
    )


def compact_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bound the number of intervals while preserving the maximum `value` on each day.

    As in a sparse table, each interval is covered by two subintervals of power-of-two length,
    flagged `opens` and `closes`. Identical subintervals are aggregated before the shuffle. Over ten
    years, a key therefore has at most 13 subintervals per day, regardless of its input row count.
    """
    start, end = col("start"), col("end")
    length = expr("shiftleft(1, length(bin(date_diff(end, start))) - 1)")
    starts = array(start, coalesce(date_sub(end, "length"), start))
    subinterval_start = col("piece")
    subinterval_end = date_add("piece", "length")
    return (
        intervals.filter(interval_contains(start, end, start))
        .select(*keys, "start", "end", "value", length.alias("length"))
        .withColumn("piece", explode(array_distinct(starts)))
        .select(
            *keys,
            subinterval_start.alias("start"),
            subinterval_end.alias("end"),
            "value",
            (subinterval_start == start).alias("opens"),
            (subinterval_end == end).alias("closes"),
        )
        .groupBy(*keys, "start", "end")
        .agg(*[F.max(name).alias(name) for name in ("value", "opens", "closes")])
    )


def max_covering_value(spans: Column, point: Column) -> Column:
    """Return the maximum value among an array's (value, start, end) spans that contain `point`."""
    covering = F.filter(
        spans, lambda span: interval_contains(span["start"], span["end"], point)
    )
    return array_max(covering["value"])


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` to `end` inclusive, or none if `start > end`."""
    return explode(when(start <= end, sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate a row with the first day of each month that overlaps `start` to `end` inclusive."""
    months = sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    return explode(when(start <= end, months))


def estimate_daily_partition_count(
    timeline: DataFrame, keys: Sequence[str], first_day: date | None, last_day: date
) -> int:
    """Estimate the partitions needed to hold one row per key and day, and to use all cores.

    Spark sizes partitions by the shuffled intervals, ignoring how many daily rows they expand to.
    """
    start = greatest(F.min("day"), lit(first_day).cast("date"))
    n_rows = approx_count_distinct(xxhash64(*keys)) * (
        date_diff(lit(last_day), start) + 1
    )
    n_partitions = ceil(timeline.select(zeroifnull(n_rows)).first()[0] / DAYS_PER_TASK)
    return max(n_partitions, timeline.sparkSession.sparkContext.defaultParallelism)


def expand_to_days(
    intervals: DataFrame, first_day: date | None, last_day: date
) -> DataFrame:
    """Expand each validity interval to one row per `day` within the date range."""
    start = greatest("day", lit(first_day).cast("date"))
    end = _last_valid_day(last_day)
    return intervals.withColumn("day", explode_days(start, end)).drop("next_update_day")


def expand_clustered_by_day(intervals: DataFrame, last_day: date) -> DataFrame:
    """Expand the full history like `expand_to_days`, clustering each day into few partitions.

    The intervals are materialized and scanned n times, with each scan producing every nth day.
    This lets the much larger daily output be written to large files without a shuffle.
    """
    materialized = materialize(intervals, "stretches")
    end = _last_valid_day(last_day)
    length = greatest(date_diff(end, "day") + 1, lit(0))
    n_intervals, n_days = materialized.agg(
        count("*"), zeroifnull(F.sum(length))
    ).first()
    # Use at least two partitions: Spark would run a union of single partitions as one task.
    n_partitions = max(ceil(n_intervals / DAYS_PER_TASK), 2)
    n_scans = min(
        max(ceil(n_days / (n_partitions * DAYS_PER_TASK)), _FEWEST_READS), _MOST_READS
    )

    def expand_every_nth_day(remainder: int) -> DataFrame:
        start = date_add("day", pmod(remainder - unix_date("day"), lit(n_scans)))
        dates = when(
            start <= end, sequence(start, end, expr(f"INTERVAL {n_scans} DAYS"))
        )
        return materialized.coalesce(n_partitions).withColumn("day", explode(dates))

    return union_by_name(map(expand_every_nth_day, range(n_scans))).drop(
        "next_update_day"
    )


def expand_to_selected_days(intervals: DataFrame, days: Sequence[date]) -> DataFrame:
    """Expand each validity interval to one row for each of the given days that it contains."""
    valid_days = F.filter(
        lit(list(days)),
        lambda d: interval_contains(col("day"), col("next_update_day"), d),
    )
    return intervals.withColumn("day", explode(valid_days)).drop("next_update_day")


def clip_intervals(
    intervals: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Clip validity intervals to `[start, end)`. A bound of None leaves that side unchanged."""
    day = col("day")
    next_update = col("next_update_day")
    clipped = {
        "day": greatest(day, lit(start).cast("date")),
        "next_update_day": least(next_update, lit(end).cast("date")),
    }
    return intervals.withColumns(clipped).filter(
        interval_contains(day, next_update, day)
    )


def merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's adjacent validity intervals with equal values. They must not overlap."""
    continues_run = struct(col("day"), *value_cols).eqNullSafe(
        lag(struct(col("next_update_day").alias("day"), *value_cols)).over(
            day_ordered_window(keys)
        )
    )
    return (
        intervals.withColumn("run_start", when(~continues_run, col("day")))
        .withColumn("run_start", F.max("run_start").over(so_far(keys)))
        .groupBy(*keys, "run_start", *value_cols)
        .agg(max_by("next_update_day", "day").alias("next_update_day"))
        .select(*keys, col("run_start").alias("day"), "next_update_day", *value_cols)
    )


def _last_valid_day(last_day: date) -> Column:
    return least(date_sub("next_update_day", 1), lit(last_day))


def _build_state_struct(timeline: DataFrame, keys: Sequence[str]) -> Column:
    return struct(
        *[name for name in timeline.columns if name not in (*keys, "next_update_day")]
    )
