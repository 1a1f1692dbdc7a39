"""Helpers for unioning DataFrames and for filtering, aggregating and ranking rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnotnull, row_number, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the key and `order` columns of each key's last row by `order` (nulls sort first).

    Uses an aggregate rather than a ranking window, so hot keys are reduced before the shuffle.
    """
    latest = F.max(struct(*order)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def combine_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge partial totals per key, using `sum` unless `aggregates` overrides it for a column."""
    return df.groupBy(*keys).agg(
        *[
            call_function((aggregates or {}).get(name, "sum"), name).alias(name)
            for name in df.columns
            if name not in keys
        ]
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `place`.

    Spark applies the limit before and after the shuffle, so hot keys are reduced on the map side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)
