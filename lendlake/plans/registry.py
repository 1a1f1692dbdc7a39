"""Filter and normalize the manually maintained market registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lower, when

from lendlake.settings import Settings

DESCRIPTION_COLUMNS = ["vtoken", "underlying_token", "underlying_token_address", "pool"]


def is_lending_market(settings: Settings) -> Column:
    """Return whether a registry entry has a non-null `vtoken` that is not excluded."""
    return col("vtoken").isNotNull() & ~col("vtoken").isin([*settings.excluded_vtokens])


def in_home_core_pool(settings: Settings) -> Column:
    """Return whether a registry entry is in the home chain's core pool (case-sensitive match)."""
    return (col("blockchain") == settings.home_chain) & (
        col("pool") == settings.core_pool
    )


def lending_markets(markets: DataFrame, settings: Settings) -> DataFrame:
    """Return the lending markets with reporting column names and lowercase pool names."""
    default_pools = [
        when(col("blockchain") == chain, pool)
        for chain, pool in settings.default_pools.items()
    ]
    return markets.filter(is_lending_market(settings)).select(
        "blockchain",
        coalesce(lower("pool"), *default_pools).alias("pool"),
        "vtoken",
        col("vtoken_contract_address").alias("vtoken_address"),
        "vtoken_decimals",
        col("symbol").alias("underlying_token"),
        "underlying_token_address",
        col("decimals").alias("underlying_token_decimals"),
        "deployment_date",
        in_home_core_pool(settings).alias("in_home_core_pool"),
    )
