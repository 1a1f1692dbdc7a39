"""Wallet segments over time: prime status, vault stakes, multisigs and e-mode."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, zeroifnull

from lendlake.functions.amounts import flag
from lendlake.functions.times import EPOCH
from lendlake.keys import WALLET_KEY
from lendlake.operators.rows import get_latest_per_key
from lendlake.operators.timelines import (
    expand_to_days,
    merge_timelines,
    resolve_overlaps,
    with_next_update,
)
from lendlake.plans.actions import event_day
from lendlake.settings import Settings

SEGMENT_FLAGS = ["prime_user", "vault_staker", "safe_multisig", "emode_user"]
SEGMENTS = [*SEGMENT_FLAGS, "emode_group"]


def get_status_rows(
    wallet_status: DataFrame, settings: Settings, *kinds: str
) -> DataFrame:
    """Return status rows of the given kinds, keyed by wallet. E-mode is home chain only."""
    reported_chain = when(col("kind") != "emode", col("blockchain"))
    return (
        wallet_status.filter(col("kind").isin(*kinds))
        .withColumn("blockchain", coalesce(reported_chain, lit(settings.home_chain)))
        .withColumnRenamed("user_address", "user")
    )


def build_prime_status_history(
    wallet_status: DataFrame, settings: Settings
) -> DataFrame:
    """Return each wallet's end-of-day prime status for days with a grant or revocation."""
    events = (
        get_status_rows(wallet_status, settings, "prime_grant", "prime_revoke")
        .filter(col("evt_block_time").isNotNull())
        .select(
            "*", event_day(), flag(col("kind") == "prime_grant").alias("prime_user")
        )
    )
    latest = get_latest_per_key(
        events, [*WALLET_KEY, "day"], ["evt_block_time", "evt_index", "prime_user"]
    )
    return with_next_update(latest.select(*WALLET_KEY, "day", "prime_user"), WALLET_KEY)


def segment_history(wallet_status: DataFrame, settings: Settings) -> DataFrame:
    """Build validity intervals for each wallet's five segment columns, which default to 0."""
    stakes = get_status_rows(wallet_status, settings, "stake").filter(
        col("staked_amount") > 0
    )
    emodes = get_status_rows(wallet_status, settings, "emode")
    multisigs = get_status_rows(wallet_status, settings, "multisig")
    return merge_timelines(
        WALLET_KEY,
        prime=build_prime_status_history(wallet_status, settings),
        stake=_build_status_timeline(stakes, lit(1)),
        multisig=multisigs.select(*WALLET_KEY, lit(EPOCH).alias("day")).distinct(),
        emode=_build_status_timeline(
            emodes, struct("block_number", "pool_id", "emode_flag")
        ),
    ).select(
        *WALLET_KEY,
        "day",
        "next_update_day",
        zeroifnull("prime.prime_user").alias("prime_user"),
        zeroifnull("stake.value").alias("vault_staker"),
        flag(col("multisig").isNotNull()).alias("safe_multisig"),
        zeroifnull("emode.value.emode_flag").alias("emode_user"),
        zeroifnull("emode.value.pool_id").alias("emode_group"),
    )


def in_any_segment() -> Column:
    """Return whether any of the five segment columns is nonzero."""
    return greatest(*[col(name) != 0 for name in SEGMENTS])


def build_daily_segments(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per wallet and day in the date range on which it belongs to any segment."""
    return expand_to_days(history.filter(in_any_segment()), first_day, last_day)


def _build_status_timeline(status_rows: DataFrame, value: Column) -> DataFrame:
    intervals = status_rows.withColumnsRenamed(
        {"start_day": "start", "next_update_day": "end"}
    )
    return resolve_overlaps(intervals.withColumn("value", value), WALLET_KEY)
