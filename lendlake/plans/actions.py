"""User actions (supplies, redeems, borrows and repays) and share transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from lendlake.functions.amounts import apply_sign
from lendlake.keys import MARKET_KEY, POSITION_KEY
from lendlake.operators.rows import union_by_name
from lendlake.settings import ZERO_ADDRESS, Settings
from lendlake.sources.families import DEBT_EVENTS, DEPOSIT_EVENTS, SHARE_EVENTS

ACTIONS = ["supply", "redeem", "borrow", "repay"]
TRANSFER_IN = "transfer in"
TRANSFER_OUT = "transfer out"


def event_to_action() -> Column:
    """Map an event name to one of the four actions, or null for any other event."""
    name = col("event_name")
    return when(name.isin(DEPOSIT_EVENTS), "supply").when(
        name.isin("redeem", *DEBT_EVENTS), name
    )


def acting_user() -> Column:
    """Return the wallet an event is attributed to. On-behalf deposits use the beneficiary."""
    beneficiary = when(col("event_name") == "mint_behalf", col("receiver"))
    return coalesce(beneficiary, "user_address")


def is_wallet(address: Column) -> Column:
    """Check that a transfer address is neither the market contract nor the zero address."""
    return (address != col("vtoken_address")) & (address != ZERO_ADDRESS)


def recorded_actions(user_events: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return all decoded and recovered actions with a positive amount, including duplicates.

    Requires no shuffle, so it suits queries that are unaffected by duplicates.
    """
    return _get_decoded_actions(user_events).unionByName(_events_to_actions(recovered))


def lending_actions(
    user_events: DataFrame, recovered: DataFrame, settings: Settings
) -> DataFrame:
    """Return the actions included in the ledger.

    Within `settings.collapsed_families`, redeems, borrows and repays that differ only in log index
    are deduplicated. All other duplicates are kept.
    """
    in_collapsed_family = col("source_family").isin([*settings.collapsed_families])
    should_deduplicate = in_collapsed_family & ~col("event_name").isin(DEPOSIT_EVENTS)
    return union_by_name(
        [
            recorded_actions(user_events.filter(~should_deduplicate), recovered),
            _get_decoded_actions(user_events.filter(should_deduplicate)).distinct(),
        ]
    )


def share_transfers(token_transfers: DataFrame, markets: DataFrame) -> DataFrame:
    """Return transfers of lending market share tokens with a positive amount."""
    return (
        token_transfers.filter(col("amount") > 0)
        .withColumnRenamed("contract_address", "vtoken_address")
        .join(markets.select(*MARKET_KEY), MARKET_KEY, "left_semi")
    )


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Split each share transfer into incoming and outgoing legs, keeping only wallet legs."""
    legs = [
        struct(lit(action).alias("action"), col(address_col).alias("user"))
        for action, address_col in (
            (TRANSFER_IN, "to_address"),
            (TRANSFER_OUT, "from_address"),
        )
    ]
    return (
        transfers.select("*", inline(array(*legs)))
        .filter(is_wallet(col("user")))
        .select(
            "action",
            *POSITION_KEY,
            col("block_time").alias("evt_block_time"),
            col("block_number").alias("evt_block_number"),
            "tx_hash",
            "evt_index",
            col("amount").alias("amount_vtoken"),
        )
    )


def net_shares() -> Column:
    """Return an aggregate of incoming minus outgoing shares over transfer legs."""
    signed_amount = apply_sign(col("amount_vtoken"), col("action") == TRANSFER_IN)
    return F.sum(signed_amount).alias("net_shares")


def daily_share_flows(legs: DataFrame) -> DataFrame:
    """Aggregate transfer legs into `net_shares` per position and day with activity."""
    return legs.groupBy(*POSITION_KEY, event_day()).agg(net_shares())


def event_day() -> Column:
    """Return the block date of an event, action or transfer leg as `day`."""
    return to_date("evt_block_time").alias("day")


def _get_decoded_actions(user_events: DataFrame) -> DataFrame:
    renames = {"contract_address": "vtoken_address", "evt_tx_hash": "tx_hash"}
    return _events_to_actions(
        user_events.withColumnsRenamed(renames).withColumn("user", acting_user())
    )


def _events_to_actions(events: DataFrame) -> DataFrame:
    is_action = (col("amount") > 0) & col("event_name").isin(
        [*SHARE_EVENTS, *DEBT_EVENTS]
    )
    return events.filter(is_action).select(
        event_to_action().alias("action"),
        *POSITION_KEY,
        "evt_block_time",
        "evt_block_number",
        "tx_hash",
        "amount",
        when(col("event_name").isin(SHARE_EVENTS), col("shares")).alias(
            "amount_vtoken"
        ),
    )
