"""Streaming tables with one row per user event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendlake.functions.times import DAY
from lendlake.keys import EVENT_KEY
from lendlake.plans.actions import acting_user, event_to_action, event_day
from lendlake.plans.datasets import Datasets
from lendlake.plans.ledger import with_usd_value
from lendlake.plans.prices import market_days
from lendlake.sources.families import is_family_mismatch, drop_family_mismatches
from lendlake.sources.inputs import Inputs
from lendlake.storage.scratch import ScratchDirectory
from lendlake.streaming.base import LiveJob, append_unseen, unseen

_VALUATION_COLUMNS = ["amount_token", "price", "amount_usd"]


class EventIngest(LiveJob):
    """Writes decoded logs to `events` exactly once, quarantining family mismatches in `strays`."""

    appends_to = ("events", "strays")

    def select(self, streams: Inputs) -> DataFrame:
        return streams["user_events"].select(
            *EVENT_KEY,
            event_day(),
            "contract_address",
            "evt_block_time",
            "event_name",
            "user_address",
            "receiver",
            "amount",
            "shares",
            "account_borrows",
        )

    def store(self, batch_df: DataFrame, change: str) -> None:
        is_mismatch = is_family_mismatch(self.settings)
        append_unseen(batch_df.filter(~is_mismatch), self.table("events"), EVENT_KEY)
        append_unseen(batch_df.filter(is_mismatch), self.table("strays"), EVENT_KEY)

    def read(self) -> DataFrame:
        return self.table("events").read()


class PricedActions(LiveJob):
    """Maintains a ledger of deduplicated events, valued with the prices available on arrival.

    Unknown event types have a null action. If events are later than the configured as-of date,
    that date is advanced so that all prices published for their days are included.
    """

    appends_to = ("actions",)

    def select(self, streams: Inputs) -> DataFrame:
        return (
            drop_family_mismatches(streams["user_events"], self.settings)
            .filter(col("amount") > 0)
            .select(
                *EVENT_KEY,
                "evt_block_time",
                col("contract_address").alias("vtoken_address"),
                event_to_action().alias("action"),
                acting_user().alias("user"),
                "amount",
                event_day(),
            )
        )

    def store(self, batch_df: DataFrame, change: str) -> None:
        ledger = self.table("actions")
        null_valuations = {
            name: lit(None).cast("double") for name in _VALUATION_COLUMNS
        }
        schema = batch_df.drop("amount").withColumns(null_valuations).schema
        ledger.prepare(schema)
        # Reload prices to pick up newly arrived files, reading only the days in this batch.
        days = ledger.partitions_of(batch_df)
        inputs = self.data.inputs.reopened().dated_on(days)
        as_of_dates = (day + DAY for day in days if day > self.settings.as_of)
        datasets = Datasets(
            inputs, self.settings.on(max(as_of_dates, default=self.settings.as_of))
        )
        with (
            ScratchDirectory.for_session(self.spark, "market-days") as scratch,
            unseen(batch_df, ledger, EVENT_KEY) as new_df,
        ):
            daily_prices = scratch.save(
                market_days(datasets.markets, datasets.market_prices)
            )
            valued_df = with_usd_value(
                new_df, daily_prices, inputs["prices_minute"], self.settings
            )
            ledger.append(valued_df.select(schema.names))

    def read(self) -> DataFrame:
        return self.table("actions").read().drop("day")
