"""Dependency graph of the derived datasets."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake.operators.timelines import expand_to_days
from lendlake.plans import (
    actions,
    fees,
    ledger,
    logs,
    market_info,
    market_stats,
    positions,
    prices,
    registry,
    segments,
    user_stats,
)
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.families import is_family_mismatch, drop_family_mismatches
from lendlake.sources.inputs import Inputs
from lendlake.storage.scratch import materialize


class Datasets:
    """Datasets derived from one set of inputs, each planned lazily on first access.

    `stored` maps warehouse table names to DataFrames. These are read instead of recomputed, so the
    same report can run on raw inputs or on the warehouse.

    Market days and market info are materialized eagerly. They are small but derived from large
    inputs, so Spark would otherwise shuffle the events joined to them before learning their size.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULTS,
        stored: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self.stored = dict(stored or {})

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Datasets:
        """Open an input folder with default settings, or return an existing instance as is."""
        return (
            source
            if isinstance(source, Datasets)
            else cls(Inputs.from_folder(spark, source))
        )

    def known_before(self, day: date) -> Datasets:
        """Return point-in-time datasets that use only events and prices dated before `day`."""
        return Datasets(self.inputs.dated_before(day), self.settings.on(day))

    @cached_property
    def user_events(self) -> DataFrame:
        """Decoded user events, excluding source family mismatches."""
        return drop_family_mismatches(self.inputs["user_events"], self.settings)

    @cached_property
    def rate_calls(self) -> DataFrame:
        """Observed exchange-rate calls, excluding source family mismatches."""
        return drop_family_mismatches(self.inputs["rate_calls"], self.settings)

    @cached_property
    def parameter_events(self) -> DataFrame:
        """Parameter changes without family mismatches. Comptroller-set incentives are all kept."""
        is_incentive = col("event_name") == "incentive"
        return self.inputs["parameter_events"].filter(
            is_incentive | ~is_family_mismatch(self.settings)
        )

    @cached_property
    def markets(self) -> DataFrame:
        """Lending markets."""
        return registry.lending_markets(self.inputs["markets"], self.settings)

    @cached_property
    def market_prices(self) -> DataFrame:
        """One price per market and day."""
        return prices.market_prices(
            self.markets, self.inputs["prices_day"], self.settings
        )

    @cached_property
    def market_days(self) -> DataFrame:
        """One row per market and day with a price, for joins that need no rates or parameters."""
        return materialize(
            prices.market_days(self.markets, self.market_prices), "market-days"
        )

    @cached_property
    def backfill_logs(self) -> DataFrame:
        """Raw logs in scope for the backfill, including those that cannot be decoded."""
        return logs.backfill_logs(
            self.inputs["raw_logs"], self.inputs["markets"], self.settings
        )

    @cached_property
    def recovered_events(self) -> DataFrame:
        """Early mint and redeem events recovered from raw logs."""
        return logs.recovered_events(self.backfill_logs)

    @cached_property
    def recorded_actions(self) -> DataFrame:
        """Lending actions before deduplication."""
        return actions.recorded_actions(self.user_events, self.recovered_events)

    @cached_property
    def lending_actions(self) -> DataFrame:
        """Supplies, redeems, borrows and repays included in the ledger."""
        return actions.lending_actions(
            self.user_events, self.recovered_events, self.settings
        )

    @cached_property
    def share_transfers(self) -> DataFrame:
        """Transfers of market share tokens."""
        return actions.share_transfers(self.inputs["token_transfers"], self.markets)

    @cached_property
    def transfer_legs(self) -> DataFrame:
        """Incoming and outgoing wallet legs of the share transfers."""
        return actions.transfer_legs(self.share_transfers)

    @cached_property
    def share_supply_history(self) -> DataFrame:
        """Each market's outstanding shares."""
        return market_stats.share_supply_history(
            self.user_events, self.recovered_events
        )

    @cached_property
    def accrual_history(self) -> DataFrame:
        """Each market's daily debt and interest."""
        return market_stats.accrual_history(
            drop_family_mismatches(self.inputs["accruals"], self.settings)
        )

    @cached_property
    def segment_history(self) -> DataFrame:
        """Validity intervals of each wallet's segments."""
        return segments.segment_history(self.inputs["wallet_status"], self.settings)

    @cached_property
    def market_info(self) -> DataFrame:
        """The `daily_market_info` table."""
        if "daily_market_info" in self.stored:
            return self.stored["daily_market_info"]
        return materialize(self.build_market_info(), "market-info")

    @cached_property
    def market_stats(self) -> DataFrame:
        """`daily_market_stats`."""
        if "daily_market_stats" in self.stored:
            return self.stored["daily_market_stats"]
        return self.build_market_stats()

    @cached_property
    def ledger(self) -> DataFrame:
        """`all_user_transactions`."""
        if "all_user_transactions" in self.stored:
            return self.stored["all_user_transactions"]
        return self.build_ledger()

    @cached_property
    def ledger_entries(self) -> DataFrame:
        """Ledger rows with their market's pool and decimals. USD values may be absent."""
        if "all_user_transactions" in self.stored:
            return ledger.ledger_to_entries(self.ledger)
        entries = ledger.entries(self.lending_actions, self.transfer_legs)
        return ledger.with_market_day(entries, self.market_days)

    @cached_property
    def valued_actions(self) -> DataFrame:
        """Ledger rows with `amount_usd`, excluding transfers."""
        if "all_user_transactions" in self.stored:
            return self.ledger_entries.filter(col("action").isin(actions.ACTIONS))
        return ledger.with_usd_value(
            self.lending_actions,
            self.market_days,
            self.inputs["prices_minute"],
            self.settings,
        )

    @cached_property
    def user_stats(self) -> DataFrame:
        """The `daily_user_stats` table."""
        if "daily_user_stats" in self.stored:
            return self.stored["daily_user_stats"]
        return self.build_user_stats()

    def position_stretches(self, since: date | None = None) -> DataFrame:
        """Return validity intervals of each position's shares and debt, exact from `since` on."""
        return positions.position_stretches(
            positions.aggregate_daily_activity(self.ledger_entries, since),
            positions.build_debt_history(self.user_events, since),
        )

    def balances(self, since: date | None = None) -> DataFrame:
        """Return daily share and debt valuations per position, including closed positions."""
        daily_positions = expand_to_days(
            self.position_stretches(since), since, self.settings.as_of
        )
        return positions.with_balances(daily_positions, self.market_info)

    def build_market_info(self, since: date | None = None) -> DataFrame:
        """Build `daily_market_info` from `since` on. Market parameters use the full history."""
        df = market_info.daily_market_info(
            prices.market_days(self.markets, self._dated_from(since).market_prices),
            self.rate_calls,
            self.parameter_events,
            self.settings,
        )
        return _filter_since(df, since)

    def build_market_stats(self, since: date | None = None) -> DataFrame:
        """The rows of `daily_market_stats` from a day on. Totals come from all history."""
        df = market_stats.daily_market_stats(
            self.market_info,
            self.share_supply_history,
            self.accrual_history,
            market_stats.aggregate_daily_liquidations(self.inputs["liquidations"]),
            self.settings,
        )
        return _filter_since(df, since)

    def build_ledger(self, since: date | None = None) -> DataFrame:
        """The rows of `all_user_transactions` from a day on. No earlier event or price is read."""
        recent = self._dated_from(since)
        return ledger.all_user_transactions(
            ledger.entries(recent.lending_actions, recent.transfer_legs),
            _filter_since(self.market_info, since),
            recent.inputs["prices_minute"],
            self.inputs["wallet_status"],
            self.settings,
        )

    def build_user_stats(
        self, since: date | None = None, by_day: bool = False
    ) -> DataFrame:
        """Build `daily_user_stats` from `since` on. Balances use the full history."""
        return user_stats.daily_user_stats(
            self.ledger_entries,
            self.market_info,
            self.user_events,
            fees.build_fee_timeline(self.inputs["borrower_fees"]),
            self.segment_history,
            self.settings,
            since,
            by_day,
        )

    def _dated_from(self, since: date | None) -> Datasets:
        return (
            self
            if since is None
            else Datasets(self.inputs.dated_from(since), self.settings)
        )


# A query's data source: an input folder, or `Datasets` with custom settings and stored tables.
Source = str | Datasets


def _filter_since(df: DataFrame, since: date | None) -> DataFrame:
    return df if since is None else df.filter(col("day") >= since)
