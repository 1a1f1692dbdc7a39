"""Activity, shares and debt per position (one wallet in one market).

Pass `since` when daily rows before that date are not needed. Earlier history is then collapsed
into one opening row per position, dated the day before `since`, which lets partial aggregation
reduce it before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    struct,
    try_sum,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import (
    round_half_away,
    scale_down,
    share_difference,
    sum_if,
)
from lendlake.functions.packing import pack_text, unpack_text
from lendlake.functions.times import DAY
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, POSITION_KEY
from lendlake.operators.rows import get_latest_per_key
from lendlake.operators.timelines import merge_timelines, so_far, with_next_update
from lendlake.plans.actions import ACTIONS, TRANSFER_IN, TRANSFER_OUT
from lendlake.plans.registry import DESCRIPTION_COLUMNS
from lendlake.sources.families import DEBT_EVENTS

DAILY_AMOUNTS = [
    *(f"daily_{action}" for action in ACTIONS),
    "net_daily_supply",
    "net_daily_borrow",
]
_GROSS = ("supply", "borrow")
_SUMS = ("exact", "rough")
TOTALS = [f"total_{action}" for action in _GROSS]
BALANCES = [
    "supply_balance",
    "supply_balance_usd",
    "borrow_balance",
    "borrow_balance_usd",
]
# The last event in this sort order reports a position's current debt.
DEBT_ORDER = ["evt_block_time", "evt_index", "account_borrows"]


def aggregate_daily_activity(
    entries: DataFrame, since: date | None = None
) -> DataFrame:
    """Aggregate ledger entries per position and active day.

    Entries on days without market info count toward shares but not token amounts. `has_pool` flags
    days that can start the position's daily series, and `raw` holds the unscaled sums used for
    lifetime totals.
    """
    action = col("action")
    decimals = col("underlying_token_decimals")
    # Sum raw amounts so offsetting flows net to exactly 0; fall back to doubles beyond 38 digits.
    sum_exprs = []
    for name in ACTIONS:
        amount = when((action == name) & decimals.isNotNull(), col("amount"))
        sum_exprs.append(try_sum(amount).alias(f"exact_{name}"))
        sum_exprs.append(F.sum(amount.cast("double")).alias(f"rough_{name}"))
    tx_hash = when(_counts_as_transaction(since), col("tx_hash"))
    entries = entries.withColumns(
        {
            "user": pack_text(col("user")),
            "tx_hash": pack_text(tx_hash),
            "day": _clamp_to_opening_day(col("day"), since),
        }
    )
    if since is None:
        # Repartition first: with few entries per position and day, the partial aggregates are
        # larger than the input rows, and the distinct count would shuffle them twice.
        entries = entries.repartition(*POSITION_KEY, "day")
    daily = entries.groupBy(*POSITION_KEY, "day").agg(
        *sum_exprs,
        sum_if(action == TRANSFER_IN, col("transferred_shares")).alias("transfer_in"),
        sum_if(action == TRANSFER_OUT, col("transferred_shares")).alias("transfer_out"),
        count_distinct("tx_hash").alias("num_txs"),
        F.max(decimals).alias("decimals"),
        bool_or(col("pool").isNotNull()).alias("has_pool"),
    )
    return daily.withColumn("user", unpack_text(col("user"))).select(
        *POSITION_KEY,
        "day",
        *[_tokens(_raw_total(name)).alias(f"daily_{name}") for name in ACTIONS],
        _tokens(_raw_net("supply", "redeem")).alias("net_daily_supply"),
        _tokens(_raw_net("borrow", "repay")).alias("net_daily_borrow"),
        "transfer_in",
        "transfer_out",
        share_difference(col("transfer_in"), col("transfer_out")).alias("net_shares"),
        "num_txs",
        "has_pool",
        struct(
            "decimals", *(f"{kind}_{name}" for name in _GROSS for kind in _SUMS)
        ).alias("raw"),
    )


def with_running_state(activity: DataFrame) -> DataFrame:
    """Add lifetime totals, the share balance, and whether the position's daily series has started.

    The totals are gross. The balance is derived from transfers only, because decoded mints and
    redeems do not cover the full history and omit wallet-to-wallet share transfers.
    """
    running_window = so_far(POSITION_KEY)
    return activity.withColumns(
        {
            **{
                f"total_{action}": _lifetime_total(action, running_window)
                for action in _GROSS
            },
            "share_balance": F.sum("net_shares").over(running_window),
            "opened": bool_or("has_pool").over(running_window),
        }
    )


def get_debt_events(user_events: DataFrame) -> DataFrame:
    """Return the events that report a debt balance, keyed by position."""
    return user_events.filter(col("event_name").isin(DEBT_EVENTS)).withColumnsRenamed(
        {"contract_address": "vtoken_address", "user_address": "user"}
    )


def build_debt_history(user_events: DataFrame, since: date | None = None) -> DataFrame:
    """Return the latest reported debt per position and day, without accruing further interest."""
    events = get_debt_events(user_events).select(
        "*", _clamp_to_opening_day(col("evt_block_date"), since)
    )
    latest = get_latest_per_key(events, [*POSITION_KEY, "day"], DEBT_ORDER)
    return with_next_update(
        latest.select(*POSITION_KEY, "day", "account_borrows"), POSITION_KEY
    )


def position_stretches(
    activity: DataFrame,
    debt_history: DataFrame,
    details: Sequence[str] = (),
    tasks: int | None = None,
    **extra_timelines: DataFrame,
) -> DataFrame:
    """Merge `state`, `debt` and any extra timelines into validity intervals per position.

    Intervals begin on the position's first `has_pool` day. The `state` struct holds the lifetime
    totals, `shares`, and the daily activity columns listed in `details`. The intervals, at most one
    per position and day, are partitioned by wallet, so later per-wallet aggregations need no
    shuffle. The running totals reuse the same partitioning.
    """
    flow_columns = ["raw", "net_shares", "has_pool"]
    state = activity.select(
        *POSITION_KEY, "day", *dict.fromkeys([*flow_columns, *details])
    )
    debt = debt_history.select(
        *POSITION_KEY, "day", col("account_borrows").cast("double").alias("raw")
    )
    merged = merge_timelines(
        POSITION_KEY,
        spread_by="user",
        tasks=tasks,
        state=state,
        debt=debt,
        **extra_timelines,
    )

    same_day_state = when(col("state.day").eqNullSafe(col("day")), col("state"))
    running_state = with_running_state(
        merged.withColumns({name: same_day_state[name] for name in flow_columns})
    )
    shares = col("share_balance").cast("double").alias("shares")
    state_struct = struct(
        "state.day", "opened", shares, *TOTALS, *(f"state.{name}" for name in details)
    )
    return (
        running_state.filter("opened")
        .withColumn("state", state_struct)
        .select(merged.columns)
    )


def with_balances(position_days: DataFrame, market_info: DataFrame) -> DataFrame:
    """Add market description columns, lifetime totals and balances to daily position rows.

    All four balances are null on days without market info.
    """
    descriptions = get_latest_per_key(
        market_info, MARKET_KEY, ["day", *DESCRIPTION_COLUMNS]
    ).drop("day")
    daily_pricing = market_info.select(
        *MARKET_DAY_KEY, "exchange_rate", "price", "underlying_token_decimals"
    )
    supply = col("state.shares") * col("exchange_rate")
    debt = scale_down(col("debt.raw"), col("underlying_token_decimals"))
    return (
        position_days.join(daily_pricing, MARKET_DAY_KEY, "left")
        .join(descriptions, MARKET_KEY, "left")
        .withColumns(
            {
                **{name: col(f"state.{name}") for name in TOTALS},
                "supply_balance": supply,
                "supply_balance_usd": round_half_away(supply * col("price"), 3),
                "borrow_balance": debt,
                "borrow_balance_usd": round_half_away(debt * col("price"), 3),
            }
        )
    )


def _lifetime_total(action: str, window: WindowSpec) -> Column:
    """Sum raw amounts before scaling, so collapsing earlier days gives bit-identical results."""
    exact_sum, approx_sum = (col(f"raw.{kind}_{action}") for kind in _SUMS)
    fits_decimal = bool_and(exact_sum.isNotNull() | approx_sum.isNull()).over(window)
    exact_total = when(fits_decimal, try_sum(exact_sum).over(window)).cast("double")
    total = coalesce(exact_total, F.sum(approx_sum).over(window))
    return zeroifnull(scale_down(total, F.max("raw.decimals").over(window)))


def _clamp_to_opening_day(day: Column, since: date | None) -> Column:
    return (day if since is None else greatest(day, lit(since - DAY))).alias("day")


def _counts_as_transaction(since: date | None) -> Column:
    is_action = col("action").isin(ACTIONS)
    return is_action if since is None else is_action & (col("day") >= since)


def _raw_total(action: str) -> Column:
    return coalesce(col(f"exact_{action}").cast("double"), f"rough_{action}", lit(0.0))


def _raw_net(inflow: str, outflow: str) -> Column:
    exact_net = col(f"exact_{inflow}") - col(f"exact_{outflow}")
    return coalesce(exact_net.cast("double"), _raw_total(inflow) - _raw_total(outflow))


def _tokens(raw_amount: Column) -> Column:
    return zeroifnull(scale_down(raw_amount, col("decimals")))
