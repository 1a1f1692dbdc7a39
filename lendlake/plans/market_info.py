"""Build `daily_market_info`: price and parameters per market and priced day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlake.functions.amounts import scale_exchange_rate
from lendlake.plans import parameters
from lendlake.settings import Settings


def daily_market_info(
    market_days: DataFrame,
    rate_calls: DataFrame,
    parameter_events: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add the effective exchange rate and market parameters to each market's priced days.

    A market that was never priced has a null day, which sorts before every parameter change, so
    the as-of join finds no parameters for it.
    """
    joined = parameters.with_liquidation_terms(
        market_days,
        parameter_events,
        settings,
        rate=parameters.build_exchange_rate_history(rate_calls),
        reserve=parameters.build_reserve_factor_history(parameter_events),
    )
    rate = scale_exchange_rate(
        col("rate.exchange_rate_raw"), col("underlying_token_decimals")
    )
    return joined.select(
        "blockchain",
        "pool",
        "vtoken",
        "vtoken_address",
        "vtoken_decimals",
        "underlying_token",
        "underlying_token_address",
        "underlying_token_decimals",
        "deployment_date",
        "day",
        "price",
        rate.alias("exchange_rate"),
        "reserve.reserve_factor",
        "liquidation_seize_share",
        "comptroller",
        "liquidation_mantissa",
    )
