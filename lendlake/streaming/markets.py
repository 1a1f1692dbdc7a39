"""Streaming aggregates per market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_date, window

from lendlake.functions.amounts import sum_if, overflow_safe_mean, overflow_safe_sum
from lendlake.keys import EVENT_KEY, MARKET_KEY, MARKET_DAY_KEY
from lendlake.plans.actions import event_to_action, event_day
from lendlake.sources.families import drop_family_mismatches
from lendlake.sources.inputs import Inputs
from lendlake.streaming.base import CountingJob, LiveJob, add_totals

_FLOW_ACTIONS = {
    "supplied": "supply",
    "redeemed": "redeem",
    "borrowed": "borrow",
    "repaid": "repay",
}


class MarketFlows(CountingJob):
    """Aggregates raw flow amounts per market over one-hour windows that slide every 15 minutes."""

    row_id = EVENT_KEY

    def select(self, streams: Inputs) -> DataFrame:
        return (
            drop_family_mismatches(streams["user_events"], self.settings)
            .filter(col("amount") > 0)
            .select(
                *EVENT_KEY,
                event_day(),
                col("contract_address").alias("vtoken_address"),
                "evt_block_time",
                event_to_action().alias("action"),
                "amount",
            )
        )

    def add(self, df: DataFrame, change: str) -> None:
        flow_sums = [
            sum_if(col("action") == action, col("amount")).alias(name)
            for name, action in _FLOW_ACTIONS.items()
        ]
        totals = (
            df.withColumn("window", window("evt_block_time", "1 hour", "15 minutes"))
            .groupBy(*MARKET_KEY, col("window.start").alias("window_start"))
            .agg(count("*").alias("event_count"), *flow_sums)
            .withColumn("day", to_date("window_start"))
        )
        add_totals(self.table("windows"), totals, [*MARKET_KEY, "window_start"], change)

    def read(self) -> DataFrame:
        net_cash_flow = expr("supplied + repaid - redeemed - borrowed")
        return (
            self.table("windows")
            .read()
            .drop("day")
            .withColumn("net_cash_flow", net_cash_flow)
        )


class AccrualDays(LiveJob):
    """Aggregates daily debt and interest per market, updating them when late accruals arrive.

    Duplicates are counted, so the only state is one row per market and day. That is small enough
    for Spark's built-in state store.
    """

    def select(self, streams: Inputs) -> DataFrame:
        latest_accrual = F.max(struct("evt_block_time", "evt_index", "total_borrows"))
        return (
            drop_family_mismatches(streams["accruals"], self.settings)
            .withColumnRenamed("contract_address", "vtoken_address")
            .groupBy(*MARKET_KEY, event_day())
            .agg(
                count("*").alias("accrual_count"),
                overflow_safe_mean(col("total_borrows")).alias("borrows_raw"),
                overflow_safe_sum(col("interest_accumulated")).alias("interest_raw"),
                latest_accrual["total_borrows"].alias("closing_borrows"),
            )
        )

    def store(self, batch_df: DataFrame, change: str) -> None:
        self.table("days").upsert(batch_df, MARKET_DAY_KEY)

    def read(self) -> DataFrame:
        return self.table("days").read()
