"""Interest and fees paid by borrowers, from an upstream report with no blockchain column."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, zeroifnull

from lendlake.operators.timelines import expand_to_days, resolve_overlaps

PAYER_KEYS = ["user", "vtoken_address"]

_DAILY_COLUMNS = [
    "interest_paid",
    "interest_paid_usd",
    "reserve_fee_usd",
    "liquidation_fee_usd",
]
_CUMULATIVE_COLUMNS = [f"cum_{name}" for name in _DAILY_COLUMNS]


def build_fee_timeline(borrower_fees: DataFrame) -> DataFrame:
    """Build a timeline with the effective report row in `value`, or null during gaps."""
    intervals = borrower_fees.select(
        col("borrower").alias("user"),
        col("contract_address").alias("vtoken_address"),
        col("fee_day").alias("start"),
        col("next_update_day").alias("end"),
        struct("fee_day", *_DAILY_COLUMNS, *_CUMULATIVE_COLUMNS).alias("value"),
    )
    return resolve_overlaps(intervals, PAYER_KEYS)


def build_fee_columns(report: Column) -> dict[str, Column]:
    """Build fee columns: daily amounts apply only on `fee_day`, cumulative ones carry forward."""
    is_fee_day = report["fee_day"] == col("day")
    daily = {f"daily_{name}": when(is_fee_day, report[name]) for name in _DAILY_COLUMNS}
    cumulative = {name: report[name] for name in _CUMULATIVE_COLUMNS}
    return {name: zeroifnull(amount) for name, amount in (daily | cumulative).items()}


def build_daily_fees(fee_intervals: DataFrame, last_day: date) -> DataFrame:
    """Return one row per borrower, market address and day covered by the report."""
    daily_fees = expand_to_days(
        fee_intervals.filter(col("value").isNotNull()), None, last_day
    )
    return daily_fees.withColumns(build_fee_columns(col("value"))).drop("value")
