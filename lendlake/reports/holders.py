"""Shareholder reports per market, based on exact balances derived from transfer legs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    date_sub,
    desc,
    floor,
    greatest,
    last_day,
    least,
    lit,
    log,
    to_date,
    trunc,
    when,
)

from lendlake.functions.amounts import to_raw_shares, to_whole_shares
from lendlake.functions.times import DAY, MICROSECOND, time_bucket, count_whole_units
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, POSITION_KEY
from lendlake.operators.lookups import lookup_join
from lendlake.operators.ordered import ordered_scan
from lendlake.operators.rows import get_top_n_per_key
from lendlake.operators.timelines import (
    explode_days,
    explode_months,
    so_far,
    with_next_update,
)
from lendlake.plans.actions import daily_share_flows, net_shares

_TOP_HOLDER_COUNT = 10
# Rank balances in log-scale buckets 0.01% wide to limit skew: no task has to sort an entire
# market, or even a large group of wallets with similar balances.
_BANDS_PER_LOG_UNIT = 10_000


def supply_concentration(legs: DataFrame, first_day: date, as_of: date) -> DataFrame:
    """Compute share concentration metrics for each market at each month end in the period.

    Holders are grouped by balance, and all metrics are aggregated over the ranked groups.
    """
    monthly_flows = legs.groupBy(
        *POSITION_KEY, last_day("evt_block_time").alias("day")
    ).agg(net_shares())
    balance_groups = (
        _build_monthly_holdings(monthly_flows, as_of)
        .withColumn("day", last_day("month"))
        .filter((col("day") == col("held_through")) & (col("day") >= first_day))
        .groupBy(*MARKET_DAY_KEY, to_raw_shares(col("share_balance")).alias("balance"))
        .agg(count("*").alias("size"))
    )
    size = col("size")
    balance = col("balance")
    total = col("total")
    ranked = ordered_scan(
        balance_groups,
        MARKET_DAY_KEY,
        order=[desc("balance")],
        chunk=-floor(log(balance) * _BANDS_PER_LOG_UNIT),
        running={"holders_so_far": size, "held_so_far": size * balance},
        overall={"holders": size, "total": size * balance},
    )
    larger_holders = col("holders_so_far") - size
    smaller_holders = col("holders") - col("holders_so_far")
    fraction = balance.cast("double") / total.cast("double")
    top_holders_in_group = greatest(
        least(size, _TOP_HOLDER_COUNT - larger_holders), lit(0)
    )
    gini_term = (smaller_holders - larger_holders) / col("holders") * size * fraction
    majority_gap = total - 2 * (col("held_so_far") - size * balance)
    majority_holders = (
        larger_holders + call_function("div", majority_gap, 2 * balance) + 1
    )
    reaches_majority = (majority_gap >= 0) & (2 * col("held_so_far") > total)
    return ranked.groupBy(*MARKET_DAY_KEY).agg(
        F.sum(size).alias("holders"),
        to_whole_shares(F.max(total)).alias("total_shares"),
        F.sum(top_holders_in_group * fraction).alias("top10_share"),
        F.sum(size * fraction * fraction).alias("hhi"),
        F.sum(gini_term).alias("gini"),
        F.min(when(reaches_majority, majority_holders)).alias("majority_holders"),
    )


def rank_daily_top_suppliers(
    legs: DataFrame, as_of: date, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` holders per market and day, including days without activity.

    Among holdings with the same date range, only the top N can rank on any of those days. Filtering
    to them before exploding to daily rows bounds the row count by the calendar, not the user count.
    """
    order = [desc("share_balance"), col("user")]
    holdings = _build_monthly_holdings(daily_share_flows(legs), as_of)
    candidates = get_top_n_per_key(
        holdings, [*MARKET_KEY, "held_from", "held_through"], order, top_n
    )
    daily_candidates = candidates.withColumn(
        "day", explode_days(col("held_from"), col("held_through"))
    )
    return get_top_n_per_key(daily_candidates, MARKET_DAY_KEY, order, top_n).select(
        *MARKET_DAY_KEY, "place", "user", "share_balance"
    )


def time_weighted_shares(legs: DataFrame, first_day: date, as_of: date) -> DataFrame:
    """Compute each position's monthly time-weighted average balance and its fraction of the market.

    The period is extended to full calendar months. Negative balances are treated as 0.
    """
    event_time = col("evt_block_time")
    balance_intervals = ordered_scan(
        legs.groupBy(*POSITION_KEY, event_time).agg(net_shares()),
        POSITION_KEY,
        order=[event_time],
        chunk=time_bucket(event_time, DAY),
        running={"balance": col("net_shares")},
        following={"until": event_time},
    )
    months = explode_months(
        greatest(to_date(event_time), trunc(lit(first_day), "month")),
        least(to_date("until"), last_day(lit(as_of))),
    )
    start = col("month").cast("timestamp_ntz")
    end = add_months("month", 1).cast("timestamp_ntz")
    overlap = least("until", end) - greatest(event_time, start)
    time_weight = count_whole_units(overlap, MICROSECOND) / count_whole_units(
        end - start, MICROSECOND
    )
    avg_balances = (
        balance_intervals.filter(col("balance") > 0)
        .withColumn("month", months)
        .groupBy(*POSITION_KEY, "month")
        .agg(F.sum(col("balance") * time_weight).alias("mean_shares"))
        .filter(col("mean_shares") > 0)
    )
    totals = avg_balances.groupBy(*MARKET_KEY, "month").agg(
        F.sum("mean_shares").alias("total")
    )
    return lookup_join(avg_balances, totals, [*MARKET_KEY, "month"]).select(
        *avg_balances.columns,
        (col("mean_shares") / col("total")).alias("market_fraction"),
    )


def _build_monthly_holdings(flows: DataFrame, as_of: date) -> DataFrame:
    """Split positive balance intervals by `month`, with inclusive `held_from` and `held_through` dates."""
    balances = flows.withColumn(
        "share_balance", F.sum("net_shares").over(so_far(POSITION_KEY))
    )
    end_day = least(date_sub("next_update_day", 1), lit(as_of))
    return (
        with_next_update(balances, POSITION_KEY)
        .filter(col("share_balance") > 0)
        .withColumn("month", explode_months(col("day"), end_day))
        .select(
            *POSITION_KEY,
            "share_balance",
            "month",
            greatest("day", "month").alias("held_from"),
            least(end_day, last_day("month")).alias("held_through"),
        )
    )
