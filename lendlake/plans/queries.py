"""Standalone queries for the intermediate datasets that feed the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, POSITION_KEY
from lendlake.operators.timelines import with_next_update
from lendlake.plans import fees, logs, market_stats, parameters, positions, segments
from lendlake.plans.datasets import Datasets, Source


def market_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one USD price per market and day, selected from three feeds after spike repair."""
    return Datasets.open(spark, source).market_prices


def exchange_rate_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean raw exchange rate per market and day with calls, as validity intervals."""
    return parameters.build_exchange_rate_history(
        Datasets.open(spark, source).rate_calls
    )


def reserve_factor_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's reserve factor as validity intervals."""
    datasets = Datasets.open(spark, source)
    return parameters.build_reserve_factor_history(datasets.parameter_events)


def comptroller_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's comptroller (its pool parameter contract) as validity intervals."""
    return parameters.build_comptroller_history(
        Datasets.open(spark, source).parameter_events
    )


def liquidation_incentive_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return pool-wide and market-level liquidation incentives as validity intervals."""
    datasets = Datasets.open(spark, source)
    return parameters.build_liquidation_incentive_history(
        datasets.parameter_events, datasets.settings
    )


def seize_share_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's emitted protocol share of seized collateral as validity intervals."""
    datasets = Datasets.open(spark, source)
    return parameters.build_seize_share_history(
        datasets.parameter_events, datasets.settings
    )


def market_liquidation_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the comptroller, liquidation incentive and seize share per market and priced day."""
    datasets = Datasets.open(spark, source)
    priced_days = datasets.market_prices.join(datasets.markets, MARKET_KEY)
    return parameters.with_liquidation_terms(
        priced_days, datasets.parameter_events, datasets.settings
    ).select(
        *MARKET_DAY_KEY,
        "comptroller",
        "liquidation_mantissa",
        "liquidation_seize_share",
    )


def share_supply_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's outstanding shares at the end of each day with a mint or redeem."""
    return Datasets.open(spark, source).share_supply_history


def market_accrual_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean debt, interest and cumulative interest per market and day with accruals."""
    return Datasets.open(spark, source).accrual_history


def daily_liquidations(spark: SparkSession, source: Source) -> DataFrame:
    """Return liquidation counts, repaid debt and protocol fees per market and day."""
    return market_stats.aggregate_daily_liquidations(
        Datasets.open(spark, source).inputs["liquidations"]
    )


def decode_raw_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Decode binary mint and redeem logs into typed rows with a decode status."""
    datasets = Datasets.open(spark, source)
    return logs.decode_logs(datasets.inputs["raw_logs"], datasets.settings)


def lending_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Return supplies, redeems, borrows and repays in a common schema.

    Includes all source families and the backfill.
    """
    return Datasets.open(spark, source).lending_actions


def transfer_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the incoming and outgoing legs of all share token transfers."""
    return Datasets.open(spark, source).transfer_legs


def user_daily_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return action totals, net flows and transaction counts per position and active day."""
    entries = Datasets.open(spark, source).ledger_entries
    return positions.aggregate_daily_activity(entries).drop("has_pool", "raw")


def user_running_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each position's lifetime supply and borrow totals and shares as validity intervals."""
    activity = positions.aggregate_daily_activity(
        Datasets.open(spark, source).ledger_entries
    )
    state = positions.with_running_state(activity)
    return with_next_update(
        state.select(*POSITION_KEY, "day", *positions.TOTALS, "share_balance"),
        POSITION_KEY,
    )


def user_debt_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reported debt per position and day as validity intervals."""
    return positions.build_debt_history(Datasets.open(spark, source).user_events)


def user_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily shares and debt per position, valued at each day's exchange rate and price."""
    balances = Datasets.open(spark, source).balances()
    return balances.select(*POSITION_KEY, "day", *positions.TOTALS, *positions.BALANCES)


def user_fees(spark: SparkSession, source: Source) -> DataFrame:
    """Expand the borrower fee report into daily rows."""
    datasets = Datasets.open(spark, source)
    intervals = with_next_update(
        fees.build_fee_timeline(datasets.inputs["borrower_fees"]), fees.PAYER_KEYS
    )
    return fees.build_daily_fees(intervals, datasets.settings.as_of)


def prime_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each wallet's end-of-day prime status as validity intervals."""
    datasets = Datasets.open(spark, source)
    return segments.build_prime_status_history(
        datasets.inputs["wallet_status"], datasets.settings
    )


def user_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return a row per wallet and day on which it is prime, a staker, a multisig or in e-mode."""
    datasets = Datasets.open(spark, source)
    settings = datasets.settings
    return segments.build_daily_segments(
        datasets.segment_history, settings.first_day, settings.as_of
    )
