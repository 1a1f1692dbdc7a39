"""The table `all_user_transactions`: one priced row per action and per transfer leg."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from lendlake.functions.amounts import scale_down
from lendlake.functions.packing import pack_text, unpack_text
from lendlake.keys import MARKET_DAY_KEY, WALLET_KEY
from lendlake.operators.lookups import interval_lookup
from lendlake.operators.rows import union_by_name
from lendlake.plans.actions import event_day
from lendlake.plans.prices import with_minute_price
from lendlake.plans.segments import get_status_rows
from lendlake.settings import Settings

# Stored alongside the published doubles so that closed balances from the ledger net to exactly 0.
EXACT_COLUMNS = ["amount", "underlying_token_decimals", "transferred_shares"]
# Packed because they account for most of a shuffled row's size.
_PACKED_COLUMNS = ["user", "tx_hash"]


def entries(actions: DataFrame, legs: DataFrame) -> DataFrame:
    """Union actions and transfer legs into a common schema.

    `amount_vtoken` is in raw share units for supplies and redeems, but whole shares for legs.
    """
    transfers = legs.drop("evt_index").withColumn(
        "transferred_shares", col("amount_vtoken")
    )
    as_double = col("amount_vtoken").cast("double")
    return union_by_name(
        df.withColumn("amount_vtoken", as_double) for df in (actions, transfers)
    )


def with_market_day(df: DataFrame, market_days: DataFrame) -> DataFrame:
    """Add each row's `day` and its market's columns for that day, or nulls if unmatched."""
    return df.withColumn("day", event_day()).join(market_days, MARKET_DAY_KEY, "left")


def with_usd_value(
    df: DataFrame, market_days: DataFrame, prices_minute: DataFrame, settings: Settings
) -> DataFrame:
    """Add market columns, `amount_token` and `amount_usd` (minute price, falling back to daily)."""
    priced = with_minute_price(df, prices_minute, market_days, settings)
    price = coalesce("minute_price", "price")
    amount = scale_down(col("amount"), col("underlying_token_decimals"))
    return (
        with_market_day(priced, market_days)
        .withColumns(
            {"price": price, "amount_token": amount, "amount_usd": amount * price}
        )
        .drop("minute_price")
    )


def with_emode(
    df: DataFrame, wallet_status: DataFrame, settings: Settings
) -> DataFrame:
    """Add the wallet's e-mode status as of each row's block, resolving overlaps by latest start."""
    intervals = get_status_rows(wallet_status, settings, "emode").select(
        *WALLET_KEY,
        col("block_number").alias("start"),
        col("next_update_block").alias("end"),
        struct("block_number", "pool_id", "emode_flag", "pool_name").alias("value"),
    )
    return interval_lookup(df, intervals, WALLET_KEY, "evt_block_number").select(
        *df.columns,
        zeroifnull("value.emode_flag").alias("emode_user"),
        zeroifnull("value.pool_id").alias("emode_id"),
        col("value.pool_name").alias("emode_label"),
    )


def all_user_transactions(
    ledger_entries: DataFrame,
    market_info: DataFrame,
    prices_minute: DataFrame,
    wallet_status: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the ledger table. Entries on days without a price get null token and USD amounts."""
    enriched = with_emode(ledger_entries, wallet_status, settings)
    packed = enriched.withColumns(
        {name: pack_text(col(name)) for name in _PACKED_COLUMNS}
    )
    valued = with_usd_value(packed, market_info, prices_minute, settings)
    return valued.withColumns(
        {name: unpack_text(col(name)) for name in _PACKED_COLUMNS}
    ).select(
        "action",
        col("blockchain").alias("chain"),
        "evt_block_time",
        col("day").alias("evt_block_date"),
        "evt_block_number",
        "user",
        "tx_hash",
        "vtoken_address",
        "vtoken",
        "pool",
        "underlying_token",
        "underlying_token_address",
        "amount_token",
        "amount_usd",
        "amount_vtoken",
        "price",
        "exchange_rate",
        "emode_user",
        "emode_id",
        "emode_label",
        *EXACT_COLUMNS,
    )


def ledger_to_entries(stored_ledger: DataFrame) -> DataFrame:
    """Rename the stored ledger's columns to match the other datasets."""
    return stored_ledger.withColumnsRenamed(
        {"chain": "blockchain", "evt_block_date": "day"}
    )
