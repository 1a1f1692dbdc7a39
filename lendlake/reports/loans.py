"""Leverage loops and loan episodes derived from borrower event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from lendlake.functions.amounts import flag, safe_ratio, sum_if
from lendlake.keys import POSITION_KEY
from lendlake.operators.ordered import ordered_scan
from lendlake.plans.actions import acting_user
from lendlake.plans.debt_steps import build_debt_changes, scan_in_chain_order
from lendlake.sources.families import DEPOSIT_EVENTS
from lendlake.storage.scratch import materialize

_LOGS_PER_CHUNK = 65_536


def detect_leverage_loops(user_events: DataFrame) -> DataFrame:
    """Find transactions in which a wallet borrows and immediately deposits into the same market."""
    keys = [*POSITION_KEY, "tx_hash"]
    order = ["evt_index", "source_family"]
    is_deposit = col("deposits")
    amount = col("amount")
    events = (
        user_events.filter(
            col("event_name").isin("borrow", *DEPOSIT_EVENTS) & (amount > 0)
        )
        .withColumnsRenamed(
            {"contract_address": "vtoken_address", "evt_tx_hash": "tx_hash"}
        )
        .withColumns({"user": acting_user(), "deposits": col("event_name") != "borrow"})
        .select(*keys, *order, is_deposit, amount)
        .distinct()
    )
    totals = events.groupBy(*keys).agg(
        sum_if(is_deposit, amount).alias("supplied"),
        sum_if(~is_deposit, amount).alias("borrowed"),
    )
    # Only the few transactions with both a borrow and a deposit need to be sorted.
    candidate_txs = materialize(
        totals.filter("supplied > 0 AND borrowed > 0"), "mixed-transactions"
    )
    ordered = ordered_scan(
        events.join(candidate_txs, keys, "left_semi"),
        keys,
        order,
        chunk=floor(col("evt_index") / _LOGS_PER_CHUNK),
        following={"deposits_next": is_deposit},
    )
    loop_counts = (
        ordered.filter(~is_deposit & col("deposits_next")).groupBy(*keys).count()
    )
    equity = (col("supplied") - col("borrowed")).cast("double")
    return (
        loop_counts.withColumnRenamed("count", "loops")
        .join(candidate_txs, keys)
        .withColumn("leverage", safe_ratio(col("supplied").cast("double"), equity))
    )


def build_loan_episodes(user_events: DataFrame) -> DataFrame:
    """Group each position's events into loans, from the first reported debt until it returns to zero."""
    has_debt = col("account_borrows") > 0
    had_debt = col("previous_debt") > 0
    is_borrow = col("event_name") == "borrow"
    event_time = col("evt_block_time")
    loan_events = materialize(
        build_debt_changes(user_events).filter(has_debt | had_debt), "loan-events"
    )
    return (
        scan_in_chain_order(loan_events, running={"loan_no": flag(~had_debt)})
        .groupBy(*POSITION_KEY, col("loan_no").cast("int").alias("loan_no"))
        .agg(
            F.max(when(~had_debt, event_time)).alias("opened_at"),
            F.max(when(~has_debt, event_time)).alias("closed_at"),
            count("*").alias("event_count"),
            F.max("account_borrows").alias("peak_debt"),
            sum_if(is_borrow, col("amount")).alias("borrowed"),
            sum_if(~is_borrow, col("amount")).alias("repaid"),
        )
    )
