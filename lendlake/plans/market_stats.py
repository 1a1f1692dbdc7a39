"""The table `daily_market_stats`: supply, debt, liquidity and revenue per market and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from lendlake.functions.amounts import (
    scale_down,
    apply_sign,
    sum_or_zero,
    to_whole_shares,
    overflow_safe_mean,
    overflow_safe_sum,
)
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY
from lendlake.operators.rows import union_by_name
from lendlake.operators.timelines import asof_join, so_far, with_next_update
from lendlake.plans.actions import event_day
from lendlake.settings import Settings
from lendlake.sources.families import SHARE_EVENTS


def share_supply_history(
    user_events: DataFrame, recovered_events: DataFrame
) -> DataFrame:
    """Compute daily and cumulative net minted shares per market, without deduplicating events."""
    share_events = user_events.filter(col("event_name").isin(SHARE_EVENTS))
    share_delta = apply_sign(col("shares"), col("event_name") != "redeem")
    daily = (
        union_by_name(
            [
                share_events.withColumnRenamed("contract_address", "vtoken_address"),
                recovered_events,
            ]
        )
        .groupBy(*MARKET_KEY, event_day())
        .agg(sum_or_zero(share_delta).alias("net"))
        .select(
            *MARKET_DAY_KEY,
            to_whole_shares(col("net")).alias("net_daily"),
            to_whole_shares(F.sum("net").over(so_far(MARKET_KEY))).alias(
                "vtoken_supply"
            ),
        )
    )
    return with_next_update(daily, MARKET_KEY)


def accrual_history(accruals: DataFrame) -> DataFrame:
    """Compute mean debt, interest and cumulative interest per market and day, in raw units."""
    daily = (
        accruals.withColumnRenamed("contract_address", "vtoken_address")
        .groupBy(*MARKET_KEY, event_day())
        .agg(
            overflow_safe_mean(col("total_borrows")).alias("borrows_raw"),
            overflow_safe_sum(col("interest_accumulated")).alias("interest_raw"),
        )
        .withColumn("interest_raw_acum", F.sum("interest_raw").over(so_far(MARKET_KEY)))
    )
    return with_next_update(daily, MARKET_KEY)


def aggregate_daily_liquidations(liquidations: DataFrame) -> DataFrame:
    """Aggregate liquidation counts, repaid debt and protocol fees per market and day."""
    return liquidations.groupBy(*MARKET_KEY, col("evt_block_date").alias("day")).agg(
        count("*").alias("liquidation_count"),
        count_distinct("borrower").alias("borrowers"),
        F.sum("repay_amount_usd").alias("repay_amount_usd"),
        F.sum("liquidation_protocol_fee_usd").alias("protocol_fee_usd"),
    )


def daily_market_stats(
    market_info: DataFrame,
    share_supply: DataFrame,
    daily_accruals: DataFrame,
    daily_liquidations: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute stats for each market's priced days, starting from its first mint or redeem.

    Supply and debt are forward-filled. Revenue is only recognized on the day it is earned, so
    revenue from unpriced days is dropped.
    """
    joined = asof_join(
        market_info,
        MARKET_KEY,
        issued=share_supply.select(*MARKET_DAY_KEY, "vtoken_supply"),
        accrued=daily_accruals.select(*MARKET_DAY_KEY, "borrows_raw", "interest_raw"),
        liquidated=daily_liquidations.select(*MARKET_DAY_KEY, "protocol_fee_usd"),
    )
    price = col("price")
    decimals = col("underlying_token_decimals")
    supply = col("issued.vtoken_supply") * col("exchange_rate")
    borrows = scale_down(col("accrued.borrows_raw"), decimals)
    interest = when(col("accrued.day") == col("day"), col("accrued.interest_raw"))
    reserve_revenue = scale_down(interest, decimals) * price * col("reserve_factor")
    earns_revenue = ~col("vtoken_address").isin([*settings.no_revenue_markets])
    fees = when(col("liquidated.day") == col("day"), col("liquidated.protocol_fee_usd"))

    daily = joined.filter(col("issued").isNotNull()).select(
        "blockchain",
        "day",
        "vtoken",
        "vtoken_address",
        "underlying_token",
        "underlying_token_address",
        "pool",
        supply.alias("token_supply"),
        (supply * price).alias("usd_supply"),
        borrows.alias("token_borrows"),
        (borrows * price).alias("usd_borrows"),
        zeroifnull(when(earns_revenue, reserve_revenue)).alias("reserve_revenue"),
        zeroifnull(fees).alias("liquidation_revenue"),
    )
    return daily.withColumns(
        {
            "token_liquidity": col("token_supply") - col("token_borrows"),
            "usd_liquidity": col("usd_supply") - col("usd_borrows"),
            "reserve_revenue_acum": F.sum("reserve_revenue").over(so_far(MARKET_KEY)),
            "liquidation_revenue_acum": F.sum("liquidation_revenue").over(
                so_far(MARKET_KEY)
            ),
        }
    )
