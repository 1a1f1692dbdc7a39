"""Reconciliation of deposits against share transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from lendlake.functions.amounts import to_raw_shares
from lendlake.keys import EVENT_KEY, POSITION_KEY
from lendlake.operators.lookups import lookup_join
from lendlake.operators.rows import get_latest_per_key, union_by_name
from lendlake.plans.actions import acting_user, event_day
from lendlake.sources.families import DEPOSIT_EVENTS, drop_family_mismatches
from lendlake.sources.inputs import Inputs
from lendlake.streaming.base import LiveJob, append_unseen

_DEPOSIT_COLUMNS = [*EVENT_KEY, "vtoken_address", "user", "shares"]
# Join keys that match a deposit to the transfer that delivers its shares.
_TRANSFER_JOIN_KEYS = [*POSITION_KEY, "evt_tx_hash", "evt_block_time", "shares"]


class DepositMatch(LiveJob):
    """Counts the matching transfers for each deposit. The count is 0 until a match arrives.

    Both streams are appended to one journal table. Each micro-batch rematches the journal rows for
    its transactions, regardless of which side arrived first, and appends the result. Match counts
    never decrease, so a deposit's row with the highest count is current, even after a batch replay.
    """

    appends_to = ("journal", "deposits")

    def select(self, streams: Inputs) -> DataFrame:
        deposits = (
            drop_family_mismatches(streams["user_events"], self.settings)
            .filter(col("event_name").isin(DEPOSIT_EVENTS))
            .withColumns({"user": acting_user(), "is_deposit": lit(True)})
        )
        renames = {
            "tx_hash": "evt_tx_hash",
            "block_time": "evt_block_time",
            "to_address": "user",
        }
        transfers = (
            streams["token_transfers"]
            .withColumnsRenamed(renames)
            .withColumn("shares", to_raw_shares(col("amount")))
            .withColumns({"source_family": lit(""), "is_deposit": lit(False)})
        )
        return union_by_name(
            df.withColumnRenamed("contract_address", "vtoken_address")
            .filter((col("shares") > 0) & col("user").isNotNull())
            .select(
                *_TRANSFER_JOIN_KEYS,
                "is_deposit",
                "source_family",
                "evt_index",
                event_day(),
            )
            for df in (deposits, transfers)
        )

    def store(self, batch_df: DataFrame, change: str) -> None:
        journal = self.table("journal")
        append_unseen(batch_df, journal, [*EVENT_KEY, "is_deposit"])
        journal_df = journal.read(journal.partitions_of(batch_df))
        self.table("deposits").append(
            _match_deposits_to_transfers(
                journal_df.join(batch_df, "evt_tx_hash", "left_semi")
            )
        )

    def read(self) -> DataFrame:
        order_columns = ["matching_transfers", "first_transfer_index"]
        return get_latest_per_key(
            self.table("deposits").read(), _DEPOSIT_COLUMNS, order_columns
        )


def _match_deposits_to_transfers(journal_df: DataFrame) -> DataFrame:
    transfer_counts = (
        journal_df.filter(~col("is_deposit"))
        .groupBy(*_TRANSFER_JOIN_KEYS)
        .agg(
            count("*").alias("transfers"),
            F.min("evt_index").alias("first_transfer_index"),
        )
    )
    return lookup_join(
        journal_df.filter("is_deposit"), transfer_counts, _TRANSFER_JOIN_KEYS
    ).select(
        *_DEPOSIT_COLUMNS,
        zeroifnull("transfers").alias("matching_transfers"),
        "first_transfer_index",
        "day",
    )
