"""Build `daily_user_stats`: balances, activity, fees and segments per position and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, when, zeroifnull

from lendlake.functions.amounts import flag
from lendlake.keys import POSITION_KEY, WALLET_KEY
from lendlake.operators.timelines import (
    expand_clustered_by_day,
    expand_to_days,
    estimate_daily_partition_count,
)
from lendlake.plans import positions
from lendlake.plans.actions import ACTIONS
from lendlake.plans.fees import PAYER_KEYS, build_fee_columns
from lendlake.plans.registry import DESCRIPTION_COLUMNS
from lendlake.plans.segments import SEGMENTS
from lendlake.settings import Settings
from lendlake.storage.scratch import materialize

_COLUMNS = [
    "user",
    "day",
    "blockchain",
    "vtoken_address",
    *DESCRIPTION_COLUMNS,
    "num_txs",
    *positions.DAILY_AMOUNTS,
    "net_daily_flow",
    *positions.TOTALS,
    *positions.BALANCES,
    "daily_interest_paid",
    "daily_interest_paid_usd",
    "cum_interest_paid",
    "cum_interest_paid_usd",
    "daily_reserve_fee_usd",
    "cum_reserve_fee_usd",
    "daily_liquidation_fee_usd",
    "cum_liquidation_fee_usd",
    "active",
    *(f"active_{action}" for action in ACTIONS),
    *SEGMENTS,
]


def daily_user_stats(
    entries: DataFrame,
    market_info: DataFrame,
    user_events: DataFrame,
    fee_timeline: DataFrame,
    segment_history: DataFrame,
    settings: Settings,
    since: date | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Return one row per position and day on which it has a positive USD balance or is active.

    This is by far the largest table (positions x days). To limit the data volume, shares, debt,
    fees and segments are merged at one row per change, and closed positions are pruned, before
    expanding to daily rows. The ledger is scanned once.

    By default, the output is partitioned by wallet for reporting. With `by_day`, a full build is
    clustered by day instead for efficient writes.
    """
    activity = materialize(
        positions.aggregate_daily_activity(entries, since), "activity"
    )
    opened_positions = activity.filter("has_pool").select(*POSITION_KEY).distinct()
    by_day = by_day and since is None
    intervals = positions.position_stretches(
        activity,
        positions.build_debt_history(user_events, since),
        details=["num_txs", "net_shares", *positions.DAILY_AMOUNTS],
        tasks=(
            None
            if by_day
            else estimate_daily_partition_count(
                activity, POSITION_KEY, since, settings.as_of
            )
        ),
        fees=opened_positions.join(fee_timeline, PAYER_KEYS),
        segments=opened_positions.join(segment_history, WALLET_KEY),
    )
    if by_day:
        # Sort by wallet to keep its positions adjacent, which improves compression.
        position_days = expand_clustered_by_day(
            _truncate_closed_intervals(intervals).sortWithinPartitions("user"),
            settings.as_of,
        )
    else:
        position_days = expand_to_days(
            _truncate_closed_intervals(intervals), since, settings.as_of
        )

    same_day_state = when(col("state.day") == col("day"), col("state"))
    action_flags = {
        action: flag(same_day_state[f"daily_{action}"] > 0) for action in ACTIONS
    }
    active_flag = flag(
        sum((action_flags[action] for action in settings.active_actions), lit(0)) > 0
    )
    enriched = positions.with_balances(position_days, market_info).withColumns(
        {
            **{
                name: same_day_state[name]
                for name in ("num_txs", *positions.DAILY_AMOUNTS)
            },
            "net_daily_flow": same_day_state["net_shares"] * col("exchange_rate"),
            **build_fee_columns(col("fees.value")),
            "active": active_flag,
            **{
                f"active_{action}": action_flag
                for action, action_flag in action_flags.items()
            },
            **{name: zeroifnull(f"segments.{name}") for name in SEGMENTS},
        }
    )
    has_balance = (col("supply_balance_usd") > 0) | (col("borrow_balance_usd") > 0)
    return enriched.filter(has_balance | (col("active") == 1)).select(*_COLUMNS)


def _truncate_closed_intervals(intervals: DataFrame) -> DataFrame:
    """Truncate intervals with no shares or debt to their first day; later days cannot be active."""
    is_closed = (col("state.shares") == 0) & (zeroifnull("debt.raw") == 0)
    end_day = when(is_closed, date_add("day", 1)).otherwise(col("next_update_day"))
    return intervals.withColumn("next_update_day", end_day)
