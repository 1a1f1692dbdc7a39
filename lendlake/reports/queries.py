"""Entry points that build each report from its input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans import parameters
from lendlake.plans.datasets import Datasets, Source
from lendlake.plans.positions import get_debt_events
from lendlake.plans.prices import get_valid_minute_prices
from lendlake.reports import (
    holders,
    interest,
    loans,
    markets,
    returns,
    risk,
    settlements,
    wallets,
)
from lendlake.sources.families import drop_family_mismatches


def protocol_daily_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily supply, debt and revenue at the pool, blockchain and protocol levels."""
    return markets.protocol_daily_totals(Datasets.open(spark, source).market_stats)


def market_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's daily utilization, borrow APR and supply APR."""
    data = Datasets.open(spark, source)
    return markets.compute_market_rates(
        data.market_stats, data.market_info, data.accrual_history
    )


def rate_curve_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Return a linear fit of borrow APR against utilization for each market."""
    return markets.fit_rate_curves(market_rates(spark, source))


def supply_change_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's daily change in USD supply, split into net deposits, interest and price."""
    data = Datasets.open(spark, source)
    return markets.attribute_supply_changes(data.market_info, data.share_supply_history)


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's monthly revenue, share of protocol revenue and prior-month revenue."""
    return markets.monthly_revenue(Datasets.open(spark, source).market_stats)


def peak_outflows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's largest net outflow over any 24-hour window."""
    return markets.compute_peak_outflows(Datasets.open(spark, source).lending_actions)


def reserve_factor_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return borrowing activity for the week before and the week after each reserve factor change."""
    data = Datasets.open(spark, source)
    history = parameters.build_reserve_factor_history(data.parameter_events)
    return markets.compute_reserve_factor_impact(history, data.lending_actions)


def supply_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end supplier concentration metrics for each market."""
    data = Datasets.open(spark, source)
    settings = data.settings
    return holders.supply_concentration(
        data.transfer_legs, settings.first_day, settings.as_of
    )


def top_suppliers_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten largest suppliers per market and day."""
    data = Datasets.open(spark, source)
    return holders.rank_daily_top_suppliers(data.transfer_legs, data.settings.as_of)


def time_weighted_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's time-weighted monthly balance and market fraction, for reward allocation."""
    data = Datasets.open(spark, source)
    settings = data.settings
    return holders.time_weighted_shares(
        data.transfer_legs, settings.first_day, settings.as_of
    )


def share_holding_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return share holding periods, matching disposals to acquisitions in FIFO order."""
    return returns.compute_share_holding_periods(
        Datasets.open(spark, source).transfer_legs
    )


def supplier_earnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the interest each supplier earned from exchange rate growth."""
    data = Datasets.open(spark, source)
    rates = parameters.build_exchange_rate_history(data.rate_calls)
    return returns.compute_supplier_earnings(data.transfer_legs, rates, data.markets)


def position_money_weighted_return(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's money-weighted USD return, which accounts for cash flow timing."""
    data = Datasets.open(spark, source)
    return returns.compute_money_weighted_return(
        data.transfer_legs, data.market_info, data.settings.as_of
    )


def active_wallets_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily, weekly and monthly active wallet counts and new wallet counts per blockchain."""
    return wallets.count_rolling_active_wallets(
        Datasets.open(spark, source).recorded_actions
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of wallets in each weekly cohort that are active in later weeks."""
    return wallets.compute_cohort_retention(
        Datasets.open(spark, source).recorded_actions
    )


def capital_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Return cross-market flows: redeems followed within an hour by a supply to another market."""
    return wallets.detect_capital_migration(
        Datasets.open(spark, source).recorded_actions
    )


def segment_balance_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily wallet counts, balances and fees for every combination of the four wallet segments."""
    return wallets.segment_balance_breakdown(Datasets.open(spark, source).user_stats)


def leverage_loops(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions that borrow and redeposit in the same market, inflating its supply."""
    return loans.detect_leverage_loops(Datasets.open(spark, source).user_events)


def loan_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each position's loans, from initial debt to full repayment."""
    return loans.build_loan_episodes(Datasets.open(spark, source).user_events)


def account_leverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each borrower's daily debt, collateral and loan-to-value ratio per pool."""
    data = Datasets.open(spark, source)
    return risk.compute_account_leverage(
        data.position_stretches(), data.market_info, data.settings.as_of
    )


def price_drop_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pool's bad debt under price drop scenarios."""
    data = Datasets.open(spark, source)
    settings = data.settings
    return risk.compute_price_drop_shortfall(
        data.balances(since=settings.as_of), settings.stable_mark
    )


def collateral_debt_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's debt broken down by collateral market."""
    data = Datasets.open(spark, source)
    return risk.collateral_debt_matrix(data.balances(since=data.settings.as_of))


def accrued_borrower_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open debt, including interest compounded since it was last reported."""
    data = Datasets.open(spark, source)
    accruals = drop_family_mismatches(data.inputs["accruals"], data.settings)
    return interest.compute_accrued_debts(get_debt_events(data.user_events), accruals)


def liquidation_settlements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the liquidator, seized collateral, incentive and protocol fee for each liquidation."""
    data = Datasets.open(spark, source)
    return settlements.build_liquidation_settlements(
        data.inputs["liquidations"], data.share_transfers, data.market_info
    )


def liquidation_cascades(spark: SparkSession, source: Source) -> DataFrame:
    """Return liquidation cascades and their sizes per blockchain."""
    return risk.detect_liquidation_cascades(
        Datasets.open(spark, source).inputs["liquidations"]
    )


def minute_price_volatility(spark: SparkSession, source: Source) -> DataFrame:
    """Return each token's daily volatility and maximum intraday drawdown."""
    data = Datasets.open(spark, source)
    return risk.compute_price_volatility(
        get_valid_minute_prices(data.inputs["prices_minute"])
    )
