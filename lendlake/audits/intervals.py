"""Checks for gaps, overlaps and empty ranges in upstream validity intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lendlake.plans.segments import get_status_rows
from lendlake.settings import Settings

_SERIES_KEY = ["source", "user", "scope"]
_INTERVAL_KEY = [*_SERIES_KEY, "start_day", "end_day"]


def get_status_intervals(
    borrower_fees: DataFrame, wallet_status: DataFrame, settings: Settings
) -> DataFrame:
    """Return distinct fee, stake and e-mode intervals, scoped by market address or blockchain."""
    fees = borrower_fees.select(
        lit("fees"), "borrower", "contract_address", "fee_day", "next_update_day"
    )
    statuses = get_status_rows(wallet_status, settings, "stake", "emode").select(
        "kind", "user", "blockchain", "start_day", "next_update_day"
    )
    intervals = fees.toDF(*_INTERVAL_KEY).unionByName(statuses.toDF(*_INTERVAL_KEY))
    return intervals.filter(col("start_day").isNotNull()).distinct()


def find_interval_issues(intervals: DataFrame) -> DataFrame:
    """Find intervals that are 'empty', 'overlap' an earlier one, or start after a 'gap'."""
    start = col("start_day")
    end = coalesce("end_day", lit(date.max))
    preceding_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    issue = (
        when(end <= start, "empty")
        .when(start < col("covered_until"), "overlap")
        .when(start > col("covered_until"), "gap")
    )
    return (
        intervals.withColumn(
            "covered_until", F.max(when(end > start, end)).over(preceding_window)
        )
        .select(*_INTERVAL_KEY, issue.alias("issue"))
        .filter(col("issue").isNotNull())
    )
