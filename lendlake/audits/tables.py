"""Data quality rules for the four warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from lendlake.keys import MARKET_DAY_KEY, POSITION_KEY
from lendlake.operators.rows import union_by_name
from lendlake.storage.scratch import materialize

# Per-table predicates that match failing rows. Most indicate gaps in the inputs rather than a bug.
_VIOLATION_CONDITIONS = {
    "daily_market_info": {
        "never_priced": "day IS NULL",
        "no_price": "day IS NOT NULL AND coalesce(price, 0) <= 0",
        "no_exchange_rate": "day IS NOT NULL AND coalesce(exchange_rate, 0) <= 0",
        "reserve_factor_out_of_range": "reserve_factor NOT BETWEEN 0 AND 1",
    },
    "daily_market_stats": {
        "negative_supply": "token_supply < 0",
        "debt_above_supply": "token_liquidity < 0",
    },
    "all_user_transactions": {
        "no_market_information": "vtoken IS NULL",
        "no_price": "vtoken IS NOT NULL AND price IS NULL",
    },
    "daily_user_stats": {
        "negative_balance": "supply_balance < 0",
        "unvalued_balance": "supply_balance_usd IS NULL",
    },
}

# `all_user_transactions` has no unique key, because identical actions produce identical rows.
_TABLE_KEYS = {
    "daily_market_info": MARKET_DAY_KEY,
    "daily_market_stats": MARKET_DAY_KEY,
    "daily_user_stats": [*POSITION_KEY, "day"],
}


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count failing rows for each table and rule."""
    return union_by_name(_check_table(name, df) for name, df in tables.items())


def _check_table(name: str, df: DataFrame) -> DataFrame:
    rules = list(_VIOLATION_CONDITIONS[name])
    counts = df.agg(
        count("*").alias("row_count"),
        *[
            count_if(expr(condition)).alias(rule)
            for rule, condition in _VIOLATION_CONDITIONS[name].items()
        ],
    )
    if name in _TABLE_KEYS:
        rules.append("repeated_key")
        counts = counts.crossJoin(_count_duplicate_keys(df, _TABLE_KEYS[name]))
    results = [
        struct(lit(rule).alias("rule"), col(rule).alias("failing_rows"))
        for rule in rules
    ]
    return counts.select(
        lit(name).alias("table_name"), inline(array(*results)), "row_count"
    )


def _count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows beyond the first for each key, shuffling full keys only for duplicate hashes."""
    hashed_keys = df.select(*keys, xxhash64(*keys).alias("hash"))
    duplicate_hashes = (
        hashed_keys.select("hash")
        .repartition("hash")
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )
    return (
        hashed_keys.join(
            materialize(duplicate_hashes.select("hash"), "repeated-hashes"),
            "hash",
            "left_semi",
        )
        .groupBy(*keys)
        .count()
        .agg(zeroifnull(F.sum(col("count") - 1)).alias("repeated_key"))
    )
