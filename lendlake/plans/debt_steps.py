"""Event-level borrow and repay history of each position, in on-chain order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from lendlake.keys import POSITION_KEY
from lendlake.operators.ordered import ordered_scan
from lendlake.plans.positions import get_debt_events

_CHAIN_ORDER = ["evt_block_number", "evt_index", "evt_tx_hash", "source_family"]
_BLOCKS_PER_CHUNK = 1_000


def build_debt_changes(user_events: DataFrame) -> DataFrame:
    """Return distinct events that report a debt balance, with `previous_debt` (initially 0)."""
    payload_cols = ["event_name", "evt_block_time", "amount", "account_borrows"]
    events = (
        get_debt_events(user_events)
        .filter(col("account_borrows").isNotNull())
        .select(*POSITION_KEY, *_CHAIN_ORDER, *payload_cols)
        .distinct()
    )
    changes = scan_in_chain_order(
        events, previous={"previous_debt": col("account_borrows")}
    )
    return changes.fillna(0, ["previous_debt"])


def scan_in_chain_order(
    events: DataFrame, **columns: Mapping[str, Column]
) -> DataFrame:
    """Run `ordered_scan` on each position's events, chunking by block range to handle skew."""
    chunk = floor(col("evt_block_number") / _BLOCKS_PER_CHUNK)
    return ordered_scan(events, POSITION_KEY, _CHAIN_ORDER, chunk, **columns)
