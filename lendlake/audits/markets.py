"""Reconciliation of market-reported values against user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, zeroifnull

from lendlake.functions.amounts import (
    SHARE_DECIMALS,
    flag,
    safe_ratio,
    scale_down,
    scale_exchange_rate,
    overflow_safe_sum,
)
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, POSITION_KEY
from lendlake.operators.timelines import asof_join, day_ordered_window, so_far
from lendlake.plans.actions import event_day


def compare_implied_exchange_rates(
    actions: DataFrame, markets: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare the exchange rate implied by mints and redeems with the rate used for valuation.

    `deviation` is relative. It grows when a market's rate calls stop, because the last observed
    rate is forward-filled, and it is null while the market has no rate. Prices are not required.
    """
    decimals = col("underlying_token_decimals")
    implied_rate = scale_down(col("amount"), decimals) / scale_down(
        col("shares"), SHARE_DECIMALS
    )
    exchange_rate = scale_exchange_rate(col("rates.exchange_rate_raw"), decimals)
    daily_exchanges = (
        actions.filter(col("amount_vtoken") > 0)
        .groupBy(*MARKET_KEY, event_day())
        .agg(
            count("*").alias("exchanges"),
            overflow_safe_sum(col("amount")).alias("amount"),
            overflow_safe_sum(col("amount_vtoken")).alias("shares"),
        )
    )
    return (
        asof_join(daily_exchanges, MARKET_KEY, rates=rates)
        .join(markets, MARKET_KEY)
        .select(
            *MARKET_DAY_KEY,
            "exchanges",
            implied_rate.alias("implied_rate"),
            exchange_rate.alias("exchange_rate"),
            (safe_ratio(implied_rate, exchange_rate) - 1).alias("deviation"),
        )
    )


def reconcile_market_debt(
    accrual_days: DataFrame, debt_history: DataFrame
) -> DataFrame:
    """Reconcile each market's reported debt with the sum of its borrowers' latest reported debts.

    Markets only report debt on accrual, so the result has one row per market and accrual day.
    Borrower debts exclude interest accrued since their last event, so a `coverage` just below 1 is
    normal. Summing debt deltas avoids expanding each position into daily rows.
    """
    debt = zeroifnull("account_borrows")
    previous_debt = zeroifnull(lag(debt).over(day_ordered_window(POSITION_KEY)))
    deltas = {
        "borrowers": flag(debt > 0) - flag(previous_debt > 0),
        "user_debt": debt - previous_debt,
    }
    borrower_totals = (
        debt_history.withColumns(deltas)
        .groupBy(*MARKET_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in deltas])
        .withColumns({name: F.sum(name).over(so_far(MARKET_KEY)) for name in deltas})
    )
    user_debt = zeroifnull("owed.user_debt")
    return asof_join(accrual_days, MARKET_KEY, owed=borrower_totals).select(
        *MARKET_DAY_KEY,
        col("borrows_raw").alias("market_debt"),
        user_debt.alias("user_debt"),
        zeroifnull("owed.borrowers").alias("borrowers"),
        safe_ratio(user_debt.cast("double"), col("borrows_raw")).alias("coverage"),
    )
