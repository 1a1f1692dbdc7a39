"""Query entry points that run each audit on its input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.audits import events, intervals, markets, prices, tables
from lendlake.jobs.warehouse import Warehouse
from lendlake.keys import MARKET_KEY
from lendlake.plans.datasets import Datasets, Source
from lendlake.plans.parameters import build_exchange_rate_history
from lendlake.plans.positions import build_debt_history
from lendlake.plans.prices import get_valid_minute_prices
from lendlake.storage.scratch import ScratchDirectory


def share_supply_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each lending market's supply from mints and redeems with its transfer balances."""
    datasets = Datasets.open(spark, source)
    share_supply = datasets.share_supply_history.join(
        datasets.markets, MARKET_KEY, "left_semi"
    )
    return events.reconcile_share_supply(share_supply, datasets.transfer_legs)


def backfill_overlap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count backfilled logs that also appear in the decoded events and are double-counted."""
    datasets = Datasets.open(spark, source)
    return events.count_backfill_overlap(
        datasets.recovered_events, datasets.user_events, datasets.settings
    )


def debt_continuity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find reported debts inconsistent with the previous event, indicating missing events."""
    return events.find_debt_discontinuities(Datasets.open(spark, source).user_events)


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count late rows missed by the nightly refresh and report the lookback they require."""
    datasets = Datasets.open(spark, source)
    return events.summarize_late_arrivals(datasets.inputs, datasets.settings)


def registry_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find contract activity not covered by the registry or the family lists."""
    datasets = Datasets.open(spark, source)
    return events.find_uncovered_activity(datasets.inputs, datasets.settings)


def price_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges in which a market has no daily price and count the affected actions."""
    datasets = Datasets.open(spark, source)
    return prices.find_coverage_gaps(
        datasets.markets,
        datasets.market_prices,
        datasets.lending_actions,
        datasets.settings.as_of,
    )


def price_spike_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find outliers in the minute price feed across all tokens."""
    return prices.find_price_spikes(
        get_valid_minute_prices(Datasets.open(spark, source).inputs["prices_minute"])
    )


def status_interval_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlaps, gaps and empty ranges in the upstream fee, stake and e-mode intervals."""
    datasets = Datasets.open(spark, source)
    fees = datasets.inputs["borrower_fees"]
    statuses = datasets.inputs["wallet_status"]
    return intervals.find_interval_issues(
        intervals.get_status_intervals(fees, statuses, datasets.settings)
    )


def implied_exchange_rate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the exchange rate implied by mints and redeems with the rate used for valuation."""
    datasets = Datasets.open(spark, source)
    rates = build_exchange_rate_history(datasets.rate_calls)
    return markets.compare_implied_exchange_rates(
        datasets.lending_actions, datasets.markets, rates
    )


def market_debt_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each market's reported debt with the debts reported in its borrowers' events."""
    datasets = Datasets.open(spark, source)
    return markets.reconcile_market_debt(
        datasets.accrual_history, build_debt_history(datasets.user_events)
    )


def warehouse_table_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the stored warehouse tables for duplicate keys, missing prices and invalid balances."""
    datasets = Datasets.open(spark, source)
    if not datasets.stored:
        warehouse = Warehouse(
            spark, ScratchDirectory.for_session(spark, "warehouse").path
        )
        warehouse.run(datasets.inputs, datasets.settings)
        datasets = warehouse.datasets(datasets.inputs, datasets.settings)
    return tables.check_tables(datasets.stored)
