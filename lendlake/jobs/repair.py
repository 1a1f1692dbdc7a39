"""Detect and rewrite partitions made stale by late-arriving data, regardless of their age."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.functions.amounts import RAW_AMOUNT_TYPE, apply_sign
from lendlake.operators.rows import union_by_name
from lendlake.storage.scratch import ScratchDirectory, materialize
from lendlake.storage.tables import Partition, Table

# Relative tolerance. Floating-point sums vary with row order, but by far less than this.
_TOLERANCE = 1e-9
_NUM_BUCKETS = 1 << 14
_IS_STORED_COLUMN = "_is_stored"


def repair(
    table: Table,
    current: DataFrame,
    usd_column: str | None = None,
    prepartitioned: bool = False,
) -> DataFrame:
    """Overwrite stale partitions so the table matches `current`, and return a summary of each.

    A partition is stale if a row was added, removed, changed or duplicated; doubles that agree to
    nine significant digits count as equal. The summary has the row counts `rows_before` and
    `rows_after`, plus the sums `usd_before` and `usd_after` if `usd_column` is given.

    Set `prepartitioned` if `current` is read from files and each partition spans only a few tasks.
    Its rows are then written directly to the table, without a staging copy or a shuffle.
    """
    table.recover()
    mismatched, double_only_mismatches, removed = _diff_partitions(table, current)
    with ScratchDirectory.for_session(table.spark, "repair") as scratch:
        updates = _filter_partitions(table, current, mismatched)
        if not prepartitioned:
            updates = scratch.save(updates, "fresh")
        stale = mismatched - _find_partitions_within_tolerance(
            table, updates, double_only_mismatches, scratch
        )
        totals_before = scratch.save(
            _compute_partition_totals(table, stale, usd_column, "before"), "before"
        )
        if stale:
            table.replace_partitions(
                _filter_partitions(table, updates, stale), prepartitioned
            )
            table.clear(removed)
        totals = union_by_name(
            [
                totals_before,
                _compute_partition_totals(table, stale, usd_column, "after"),
            ]
        )
        aggs = [
            zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_before", "rows_after")
        ]
        if usd_column:
            aggs += [F.sum(name).alias(name) for name in ("usd_before", "usd_after")]
        return materialize(totals.groupBy(table.partition_by).agg(*aggs), "repaired")


def _diff_partitions(table: Table, current: DataFrame) -> tuple[set, set, set]:
    """Return the partitions that differ at all, that differ only in doubles, and that were removed.

    Compares per-partition checksums (sums of 64-bit row hashes) to avoid shuffling the rows.
    """
    checksums = (
        _union_stored_and_current(table.read(), current)
        .groupBy(table.partition_by)
        .agg(
            _checksum_difference(current.columns),
            _checksum_difference(_get_exact_columns(current)),
            bool_and(_IS_STORED_COLUMN),
        )
        .collect()
    )
    mismatched = {partition for partition, full_diff, _, _ in checksums if full_diff}
    double_only_mismatches = mismatched - {
        partition for partition, _, exact_diff, _ in checksums if exact_diff
    }
    return (
        mismatched,
        double_only_mismatches,
        {partition for partition, *_, is_removed in checksums if is_removed},
    )


def _find_partitions_within_tolerance(
    table: Table, updates: DataFrame, partitions: set, scratch: ScratchDirectory
) -> set:
    """Return the subset of `partitions` whose double columns match within the tolerance.

    The partitions must already match on all other columns. Rows are hash-bucketed by those columns,
    and only buckets with mismatched checksums are compared row by row.
    """
    if not partitions:
        return set()
    exact_columns = _get_exact_columns(updates)
    double_columns = [name for name in updates.columns if name not in exact_columns]
    bucket = xxhash64(
        table.partition_by, pmod(xxhash64(*exact_columns), lit(_NUM_BUCKETS))
    )
    combined = _union_stored_and_current(
        table.read(partitions), _filter_partitions(table, updates, partitions)
    )
    combined = combined.withColumn("_bucket", bucket)
    checksums = combined.groupBy("_bucket").agg(
        _checksum_difference(updates.columns).alias("imbalance")
    )
    mismatched_buckets = scratch.save(
        checksums.filter("imbalance != 0").select("_bucket"), "buckets"
    )

    duplicate_index = row_number().over(
        Window.partitionBy("key", _IS_STORED_COLUMN).orderBy("doubles")
    )
    side_filters = {"old": col(_IS_STORED_COLUMN), "new": ~col(_IS_STORED_COLUMN)}
    all_close = reduce(
        and_,
        (_is_close(col(f"old.{name}"), col(f"new.{name}")) for name in double_columns),
    )
    changed = (
        combined.join(mismatched_buckets, "_bucket", "left_semi")
        .select(
            struct(*exact_columns).alias("key"),
            _IS_STORED_COLUMN,
            struct(*double_columns).alias("doubles"),
        )
        .repartition("key")
        .withColumn("copy", duplicate_index)
        .groupBy("key", "copy")
        .agg(
            *[
                F.max(when(condition, col("doubles"))).alias(name)
                for name, condition in side_filters.items()
            ]
        )
        .filter(~all_close)
    )
    return partitions - set(table.partitions_of(changed.select("key.*")))


def _get_exact_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype != "double"]


def _union_stored_and_current(stored: DataFrame, current: DataFrame) -> DataFrame:
    sides = {True: stored.select(current.columns), False: current}
    return union_by_name(
        df.withColumn(_IS_STORED_COLUMN, lit(is_stored))
        for is_stored, df in sides.items()
    )


def _checksum_difference(columns: Sequence[str]) -> Column:
    return F.sum(apply_sign(_row_hash(columns), col(_IS_STORED_COLUMN)))


def _is_close(old: Column, new: Column) -> Column:
    within_tolerance = F.abs(old - new) < _TOLERANCE * greatest(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | coalesce(within_tolerance, lit(False))


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    fields = [expr for name in columns for expr in (isnull(name), col(name))]
    return xxhash64(*fields).cast(RAW_AMOUNT_TYPE)


def _filter_partitions(
    table: Table, df: DataFrame, partitions: Collection[Partition]
) -> DataFrame:
    partition_column = col(table.partition_by)
    non_null_values = [value for value in partitions if value is not None]
    return df.filter(
        partition_column.isin(non_null_values)
        | (partition_column.isNull() & lit(None in partitions))
    )


def _compute_partition_totals(
    table: Table, partitions: set, usd_column: str | None, suffix: str
) -> DataFrame:
    usd_aggs = [F.sum(usd_column).alias(f"usd_{suffix}")] if usd_column else []
    by_partition = table.read(partitions).groupBy(table.partition_by)
    return by_partition.agg(count("*").alias(f"rows_{suffix}"), *usd_aggs)
