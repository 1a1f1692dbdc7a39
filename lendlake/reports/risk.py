"""Risk reports on leverage, collateral coverage, price volatility and liquidation cascades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnull,
    lag,
    lit,
    log,
    sqrt,
    struct,
    to_date,
    when,
)

from lendlake.functions.amounts import (
    positive_part,
    safe_ratio,
    round_half_away,
    sum_if,
)
from lendlake.keys import ACCOUNT_KEY, TOKEN_KEY, WALLET_KEY
from lendlake.operators.sessions import sessionize
from lendlake.operators.timelines import expand_to_days
from lendlake.plans.positions import with_balances

_USD_BALANCES = {"supply_usd": "supply_balance_usd", "borrow_usd": "borrow_balance_usd"}
# Tolerance in USD for rounding error in floating-point sums.
_UNDERWATER_MARGIN = 0.00001


def compute_account_leverage(
    intervals: DataFrame, market_info: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily collateral, debt, loan-to-value ratio and shortfall for each account with debt."""
    daily_positions = expand_to_days(_clip_to_first_debt(intervals), None, as_of)
    supply = col("supply_usd")
    debt = col("borrow_usd")
    totals = [
        round_half_away(F.sum(positive_part(col(balance))), 3).alias(name)
        for name, balance in _USD_BALANCES.items()
    ]
    return (
        with_balances(daily_positions, market_info)
        .groupBy(*ACCOUNT_KEY, "day")
        .agg(
            *totals, count_if(isnull("supply_balance_usd")).alias("unvalued_positions")
        )
        .filter(debt > 0)
        .select(
            *ACCOUNT_KEY,
            "day",
            supply,
            debt,
            safe_ratio(debt, supply).alias("loan_to_value"),
            positive_part(debt - supply).alias("shortfall_usd"),
            "unvalued_positions",
        )
    )


def compute_price_drop_shortfall(
    current_balances: DataFrame,
    stablecoin_marker: str,
    drop_percents: Sequence[int] = (0, 10, 25, 50),
) -> DataFrame:
    """Compute each pool's bad debt if all non-stablecoin prices fell by each of `drop_percents`."""
    is_stablecoin = col("underlying_token").contains(stablecoin_marker)
    price_multiplier = when(is_stablecoin, 1.0).otherwise(1 - col("drop_percent") / 100)
    stressed_totals = [
        F.sum(positive_part(col(balance)) * price_multiplier).alias(name)
        for name, balance in _USD_BALANCES.items()
    ]
    shortfall = col("borrow_usd") - col("supply_usd")
    is_underwater = shortfall > _UNDERWATER_MARGIN
    return (
        current_balances.withColumn("drop_percent", explode(lit(list(drop_percents))))
        .groupBy(*ACCOUNT_KEY, "drop_percent")
        .agg(*stressed_totals)
        .filter(col("borrow_usd") > 0)
        .groupBy("blockchain", "pool", "drop_percent")
        .agg(
            count("*").alias("borrowers"),
            F.sum("borrow_usd").alias("debt_usd"),
            count_if(is_underwater).alias("underwater_accounts"),
            sum_if(is_underwater, shortfall).alias("shortfall_usd"),
        )
    )


def collateral_debt_matrix(current_balances: DataFrame) -> DataFrame:
    """Allocate each market's debt to the collateral markets that back it within the same pool.

    Each debt is allocated pro rata by value across the account's deposits, or to a null market if there
    are none. An account has at most one debt and one deposit per registered market.
    """
    deposit = col("supply_balance_usd")
    debt = col("borrow_balance_usd")
    deposits, debts = (
        collect_list(when(usd > 0, struct("vtoken_address", usd.alias("usd"))))
        for usd in (deposit, debt)
    )
    weight = coalesce(safe_ratio(col("deposit.usd"), col("collateral")), lit(1.0))
    return (
        current_balances.groupBy(*ACCOUNT_KEY)
        .agg(
            debts.alias("debts"),
            deposits.alias("deposits"),
            F.sum(positive_part(deposit)).alias("collateral"),
        )
        .withColumn("debt", explode("debts"))
        .withColumn("deposit", explode_outer("deposits"))
        .groupBy(
            "blockchain",
            col("debt.vtoken_address").alias("debt_address"),
            col("deposit.vtoken_address").alias("collateral_address"),
        )
        .agg(
            count("*").alias("borrowers"),
            F.sum(col("debt.usd") * weight).alias("debt_usd"),
        )
    )


def detect_liquidation_cascades(
    liquidations: DataFrame,
    gap: timedelta = timedelta(minutes=10),
    min_liquidations: int = 3,
) -> DataFrame:
    """Sessionize liquidations per blockchain into cascades, with at most `gap` between events."""
    return (
        sessionize(liquidations.distinct(), ["blockchain"], "evt_block_time", gap)
        .groupBy("blockchain", col("session_start").alias("started_at"))
        .agg(
            F.max("evt_block_time").alias("ended_at"),
            count("*").alias("liquidation_count"),
            count_distinct("borrower").alias("borrowers"),
            count_distinct("vtoken_address").alias("market_count"),
            F.sum("repay_amount_usd").alias("repay_amount_usd"),
        )
        .filter(col("liquidation_count") >= min_liquidations)
    )


def compute_price_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility and max drawdown per token and day with at least two minute prices."""
    price = col("price")
    intraday_window = Window.partitionBy(*TOKEN_KEY, "day").orderBy("price_time")
    return (
        ticks.withColumn("day", to_date("price_time"))
        .withColumn("log_return", log(price / lag(price).over(intraday_window)))
        .withColumn("drawdown", 1 - price / F.max(price).over(intraday_window))
        .groupBy(*TOKEN_KEY, "day")
        .agg(
            count("*").alias("price_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(col("price_count") >= 2)
    )


def _clip_to_first_debt(intervals: DataFrame) -> DataFrame:
    """Drop the days before each wallet's first debt. Most wallets never borrow and are dropped entirely."""
    debt_day = when(col("debt.raw") != 0, col("day"))
    return (
        intervals.withColumn(
            "first_debt", F.min(debt_day).over(Window.partitionBy(*WALLET_KEY))
        )
        .filter(col("first_debt").isNotNull())
        .withColumn("day", greatest("day", "first_debt"))
    )
