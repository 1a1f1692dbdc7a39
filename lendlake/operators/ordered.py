"""Running totals and lag/lead values for keys too large to process in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType

from lendlake.operators.rows import drop_null_rows


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute window functions over `keys` in `order` without sending a whole key to one task.

    Each mapping defines output columns: `running` for cumulative sums including the current row,
    `overall` for per-key totals, and `previous` and `following` for lag and lead values. Empty
    sums are 0.

    `chunk` splits a key's rows into consecutive ranges, such as hours or block ranges. Rows are
    sorted only within their chunk; one summary row per chunk carries the state across chunks.
    Keys and chunks must be non-null, and lag/lead requires an `order` of plain ascending columns.
    """
    chunk_keys = [*keys, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    summary_cols, carry_cols, output_cols = {}, {}, {}
    for name, value in (running or {}).items():
        summary_cols[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(key_window.rowsBetween(start, -1))
        running_sum = F.sum(value).over(
            chunk_window.rowsBetween(start, Window.currentRow)
        )
        sum_type = _get_partial_sum_type(df, value)
        local, offset = (
            zeroifnull(c).cast(sum_type) for c in (running_sum, f"_carry.{name}")
        )
        output_cols[name] = local + offset
    for name, value in (overall or {}).items():
        summary_cols[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(key_window.rowsBetween(start, end))
        output_cols[name] = zeroifnull(f"_carry.{name}")
    for values, shift_fn, boundary_fn in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (values or {}).items():
            summary_cols[name] = boundary_fn(value, struct(*order))
            carry_cols[name] = shift_fn(name).over(key_window)
            is_boundary = shift_fn("_chunk").over(chunk_window).isNull()
            shifted = shift_fn(value).over(chunk_window)
            output_cols[name] = when(is_boundary, col(f"_carry.{name}")).otherwise(
                shifted
            )

    # Filter nulls up front: Spark would infer this on only one join side, preventing shuffle reuse.
    chunked = drop_null_rows(df.withColumn("_chunk", chunk), chunk_keys)
    chunk_state = (
        chunked.groupBy(*chunk_keys)
        .agg(*_alias_columns(summary_cols))
        .select(*chunk_keys, struct(*_alias_columns(carry_cols)).alias("_carry"))
    )
    return chunked.join(chunk_state, chunk_keys).select(
        *df.columns, *_alias_columns(output_cols)
    )


def _get_partial_sum_type(df: DataFrame, value: Column) -> DataType:
    """Return a type in which two partial sums can be added without losing decimal scale."""
    sum_type = df.select(F.sum(value)).schema[0].dataType
    if isinstance(sum_type, DecimalType) and sum_type.scale > 0:
        return DecimalType(min(sum_type.precision, 37), sum_type.scale)
    return sum_type


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
