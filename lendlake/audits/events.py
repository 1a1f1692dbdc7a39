"""Completeness, uniqueness and timeliness checks for decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lag,
    lit,
    to_date,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import share_difference, apply_sign, sum_if
from lendlake.functions.times import HOUR, floor_seconds
from lendlake.keys import EVENT_KEY, MARKET_KEY, MARKET_DAY_KEY, TOKEN_KEY
from lendlake.operators.ordered import ordered_scan
from lendlake.operators.rows import union_by_name
from lendlake.operators.timelines import day_ordered_window, merge_timelines, so_far
from lendlake.plans.actions import event_day, net_shares
from lendlake.plans.debt_steps import build_debt_changes
from lendlake.plans.registry import is_lending_market
from lendlake.settings import Settings
from lendlake.sources.families import is_family_mismatch
from lendlake.sources.inputs import Inputs
from lendlake.storage.scratch import materialize

_BLOCK_TIME_COLUMNS = {
    "user_events": "evt_block_time",
    "accruals": "evt_block_time",
    "token_transfers": "block_time",
}


def reconcile_share_supply(
    share_supply: DataFrame, transfer_legs: DataFrame
) -> DataFrame:
    """Reconcile daily share supply from mints and redeems with balances from transfers."""
    held_shares = (
        transfer_legs.groupBy(*MARKET_KEY, event_day())
        .agg(net_shares())
        .withColumn("shares", F.sum("net_shares").over(so_far(MARKET_KEY)))
    )
    previous_difference = zeroifnull(
        lag("difference").over(day_ordered_window(MARKET_KEY))
    )
    return (
        merge_timelines(MARKET_KEY, issued=share_supply, held=held_shares)
        .select(
            *MARKET_DAY_KEY,
            zeroifnull("issued.vtoken_supply").alias("issued_shares"),
            zeroifnull("held.shares").alias("held_shares"),
        )
        .withColumn(
            "difference", share_difference(col("issued_shares"), col("held_shares"))
        )
        .withColumn(
            "new_difference", share_difference(col("difference"), previous_difference)
        )
    )


def count_backfill_overlap(
    recovered: DataFrame, user_events: DataFrame, settings: Settings
) -> DataFrame:
    """Count backfilled logs that also appear in the decoded events and are double-counted."""
    decoded_keys = (
        user_events.filter(col("blockchain") == settings.home_chain)
        .select(
            col("evt_tx_hash").alias("tx_hash"), col("evt_index").alias("log_index")
        )
        .distinct()
        .withColumn("doubled", lit(True))
    )
    is_duplicate = col("doubled")
    return (
        recovered.distinct()
        .join(decoded_keys, ["tx_hash", "log_index"], "left")
        .groupBy("vtoken_address", "event_name")
        .agg(
            count("*").alias("backfilled_logs"),
            count(is_duplicate).alias("doubled_logs"),
            sum_if(is_duplicate, col("amount")).alias("doubled_amount"),
            sum_if(is_duplicate, col("shares")).alias("doubled_shares"),
            F.min(when(is_duplicate, col("evt_block_time"))).alias("first_doubled_at"),
        )
    )


def find_debt_discontinuities(user_events: DataFrame) -> DataFrame:
    """Find reported debts that are inconsistent with the previous one, indicating a missing event.

    Higher-than-expected debt is attributed to interest unless the previous debt was zero.
    """
    debt_delta = apply_sign(col("amount"), col("event_name") == "borrow")
    unexplained = col("account_borrows") - col("previous_debt") - debt_delta
    has_unexplained_new_debt = (unexplained > 0) & (col("previous_debt") == 0)
    issue = when(unexplained < 0, "debt_too_low").when(
        has_unexplained_new_debt, "debt_from_nothing"
    )
    return (
        build_debt_changes(user_events)
        .withColumns({"unexplained": unexplained, "issue": issue})
        .filter(col("issue").isNotNull())
        .select(
            *EVENT_KEY,
            "vtoken_address",
            "user",
            "previous_debt",
            "unexplained",
            "issue",
        )
    )


def summarize_late_arrivals(inputs: Inputs, settings: Settings) -> DataFrame:
    """Summarize, per input and day, rows that arrive too late for the nightly lookback window.

    The p99 delay is exact and is computed from a histogram of delays in seconds.
    """
    arrivals = union_by_name(
        inputs[name].select(
            lit(name).alias("source"), col(time_col).alias("time"), "ingested_at"
        )
        for name, time_col in _BLOCK_TIME_COLUMNS.items()
    )
    first_run_date = date_add(
        to_date(col("ingested_at") - lit(settings.nightly_hour * HOUR)), 1
    )
    lag_days = greatest(datediff(first_run_date, to_date("time")), lit(0))
    delay_seconds = floor_seconds(col("ingested_at") - col("time"))
    histogram = arrivals.groupBy(
        "source", to_date("time").alias("day"), delay_seconds.alias("delay")
    ).agg(
        count("*").alias("row_count"),
        count_if(lag_days > settings.lookback_days).alias("missed_rows"),
        F.max(lag_days).alias("lag"),
    )
    cumulative = ordered_scan(
        materialize(histogram, "delays"),
        ["source", "day"],
        order=["delay"],
        chunk=floor(col("delay") / HOUR.total_seconds()),
        running={"as_quick": col("row_count")},
        overall={"total": col("row_count")},
    )
    covers_p99 = 100 * col("as_quick") >= 99 * col("total")
    return cumulative.groupBy("source", "day").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missed_rows").alias("missed_rows"),
        F.max("lag").alias("lookback_needed"),
        F.min(when(covers_p99, col("delay"))).alias("p99_delay_seconds"),
    )


def find_uncovered_activity(inputs: Inputs, settings: Settings) -> DataFrame:
    """Summarize events and accruals not covered by the family lists or the registry, by reason."""
    registry = inputs["markets"].select(
        "blockchain",
        col("vtoken_contract_address").alias("contract_address"),
        "deployment_date",
        is_lending_market(settings).alias("lends"),
    )
    activity = union_by_name(
        inputs[name]
        .select(*TOKEN_KEY, "source_family", "evt_tx_hash", "evt_block_time")
        .withColumn("is_accrual", lit(name == "accruals"))
        for name in ("user_events", "accruals")
    )
    reason = (
        when(is_family_mismatch(settings), "stray")
        .when(col("lends").isNull(), "unregistered")
        .when(~col("lends"), "excluded")
        .when(to_date("evt_block_time") < col("deployment_date"), "before_deployment")
    )
    return (
        activity.join(registry, TOKEN_KEY, "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy(*TOKEN_KEY, "source_family", "reason")
        .agg(
            count_if(~col("is_accrual")).alias("event_rows"),
            count_if("is_accrual").alias("accrual_rows"),
            count_distinct("evt_tx_hash").alias("transactions"),
            F.min("evt_block_time").alias("first_seen"),
            F.max("evt_block_time").alias("last_seen"),
        )
    )
