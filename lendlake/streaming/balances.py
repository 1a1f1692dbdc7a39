"""Current share balance per position, computed from the token transfer stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from lendlake.keys import POSITION_KEY, TRANSFER_KEY
from lendlake.operators.rows import combine_totals
from lendlake.plans.actions import net_shares, share_transfers, transfer_legs
from lendlake.sources.inputs import Inputs
from lendlake.storage.layers import LayeredTable
from lendlake.streaming.base import CountingJob


class ShareBalances(CountingJob):
    """Aggregates net shares, transfer leg count and first and last transfer time per position."""

    row_id = TRANSFER_KEY

    @property
    def balances(self) -> LayeredTable:
        """The table that stores the balances."""
        return LayeredTable(
            self.spark, f"{self.folder}/balances", _merge_balance_totals
        )

    def select(self, streams: Inputs) -> DataFrame:
        transfers = share_transfers(streams["token_transfers"], self.data.markets)
        return transfers.drop("ingested_at").withColumn("day", to_date("block_time"))

    def add(self, df: DataFrame, change: str) -> None:
        totals = (
            transfer_legs(df)
            .groupBy(*POSITION_KEY)
            .agg(
                net_shares().alias("share_balance"),
                count("*").alias("leg_count"),
                F.min("evt_block_time").alias("first_seen"),
                F.max("evt_block_time").alias("last_seen"),
            )
        )
        self.balances.add(totals, change)

    def read(self) -> DataFrame:
        return self.balances.read()


def _merge_balance_totals(totals: DataFrame) -> DataFrame:
    return combine_totals(
        totals, POSITION_KEY, {"first_seen": "min", "last_seen": "max"}
    )
