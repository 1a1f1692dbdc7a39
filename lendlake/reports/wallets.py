"""Wallet reports: active users, cohort retention, capital migration and segment balances."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import sum_if, sum_or_zero
from lendlake.functions.times import HOUR, MICROSECOND, SECOND, time_bucket
from lendlake.keys import MARKET_KEY, WALLET_KEY
from lendlake.operators.timelines import (
    day_ordered_window,
    explode_days,
    so_far,
    with_next_update,
)
from lendlake.plans.actions import event_day
from lendlake.plans.segments import SEGMENT_FLAGS


def count_rolling_active_wallets(
    actions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact daily counts of rolling active wallets and new wallets per blockchain.

    On any day, a wallet is counted once through its latest active day. Activity can therefore be
    pre-aggregated by day and by how long it remains the latest, before exploding to calendar days.
    """
    chain_key, age = ["blockchain"], col("age")
    days_as_latest = least(
        datediff(lead("day").over(day_ordered_window(WALLET_KEY)), "day"),
        lit(max(window_days)),
    )
    activity_counts = (
        actions.select(*WALLET_KEY, event_day())
        .distinct()
        .withColumns(
            {
                "latest_for": days_as_latest,
                "before": lag("day").over(day_ordered_window(WALLET_KEY)),
            }
        )
        .groupBy(*chain_key, "day", "latest_for")
        .agg(count("*").alias("wallets"), count_if(isnull("before")).alias("new"))
    )
    count_exprs = {
        f"active_{days}d": sum_if(age < days, col("wallets")) for days in window_days
    }
    count_exprs["new_users"] = sum_if(age == 0, col("new"))
    daily_counts = (
        activity_counts.withColumn(
            "last_visit", F.max("day").over(Window.partitionBy(*chain_key))
        )
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(*chain_key, "last_visit", date_add("day", age).alias("day"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumn("total_users", F.sum("new_users").over(so_far(chain_key)))
    )
    end_day = least(date_sub("next_update_day", 1), "last_visit")
    has_counts = col("date") == col("day")
    return (
        with_next_update(daily_counts, chain_key)
        .withColumn("date", explode_days(col("day"), end_day))
        .select(
            *chain_key,
            col("date").alias("day"),
            *[
                when(has_counts, col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ],
            "total_users",
        )
    )


def compute_cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention per blockchain, with cohorts based on each wallet's first active week."""
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    weekly_counts = (
        actions.select(*WALLET_KEY, trunc(event_day(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*WALLET_KEY)))
        .groupBy("blockchain", "cohort_week", "week")
        .agg(count("*").alias("wallets"))
    )
    wallets_by_week = map_from_entries(collect_list(struct("week", "wallets")))
    cohort_size = col("by_week")[col("cohort_week")]
    active_users = zeroifnull(try_element_at("by_week", col("week")))
    return (
        weekly_counts.groupBy("blockchain", "cohort_week")
        .agg(wallets_by_week.alias("by_week"))
        .withColumn("latest", weekly_counts.select(F.max("week")).scalar())
        .withColumn(
            "week", explode(F.expr("sequence(cohort_week, latest, INTERVAL 7 DAYS)"))
        )
        .select(
            "blockchain",
            "cohort_week",
            week_no.alias("week_no"),
            cohort_size.alias("cohort_size"),
            active_users.alias("active_users"),
            (active_users / cohort_size).alias("retention"),
        )
    )


def detect_capital_migration(
    actions: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Aggregate redeems whose wallet's next supply goes to another market within `max_gap`.

    The supply can be on any blockchain. Events are assigned to time buckets of length `max_gap`,
    and each supply is replicated into the previous bucket. A redeem can then be matched within
    its own bucket, which spreads a hot wallet across many tasks to limit skew.
    """
    event_time = col("evt_block_time")
    is_redeem = col("action") == "redeem"
    dedup_key = struct("evt_block_number", "tx_hash", "amount", "amount_vtoken")
    bucket = time_bucket(event_time, max_gap)
    bucketed_events = (
        actions.filter(col("action").isin("supply", "redeem"))
        .groupBy("user", event_time, "action", *MARKET_KEY)
        .agg(count_distinct(when(is_redeem, dedup_key)).alias("redeems"))
        .withColumn("micros", time_bucket(event_time, MICROSECOND))
        .withColumn(
            "slot", explode(sequence(bucket - (~is_redeem).cast("int"), bucket))
        )
    )
    lookahead_window = (
        Window.partitionBy("user", "slot")
        .orderBy(desc("micros"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    supply = when(~is_redeem, struct("micros", struct(*MARKET_KEY).alias("market")))
    gap_seconds = (col("next.micros") - col("micros")) / (SECOND / MICROSECOND)
    is_migration = (gap_seconds <= max_gap.total_seconds()) & (
        col("next.market") != struct(*MARKET_KEY)
    )
    return (
        bucketed_events.withColumn("next", F.min(supply).over(lookahead_window))
        .filter(is_redeem & is_migration)
        .groupBy(
            *[col(name).alias(f"from_{name}") for name in MARKET_KEY],
            *[col(f"next.market.{name}").alias(f"to_{name}") for name in MARKET_KEY],
        )
        .agg(
            F.sum("redeems").alias("moves"),
            count_distinct("user").alias("users"),
            (F.sum(col("redeems") * gap_seconds) / F.sum("redeems")).alias(
                "mean_gap_seconds"
            ),
        )
    )


def segment_balance_breakdown(user_stats: DataFrame) -> DataFrame:
    """Aggregate daily wallets, balances and fees for every segment combination; null means any value.

    A wallet can be in different segments on different blockchains, so wallet counts are not
    additive across a flag. Wallets with the same segment `profile` roll up identically, though,
    so the cube is computed over the few profiles instead of expanding every position 16 times.
    """
    amount_columns = {
        "supply_usd": "supply_balance_usd",
        "borrow_usd": "borrow_balance_usd",
        "interest_paid_usd": "daily_interest_paid_usd",
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("positions", *amount_columns)]
    memberships = collect_list(struct(*SEGMENT_FLAGS, "active"))
    profiles = (
        user_stats.groupBy("day", "user", *SEGMENT_FLAGS)
        .agg(
            F.max("active").alias("active"),
            count("*").alias("positions"),
            *[
                sum_or_zero(column).alias(name)
                for name, column in amount_columns.items()
            ],
        )
        .withColumn(
            "profile", sort_array(memberships.over(Window.partitionBy("day", "user")))
        )
        .groupBy("day", "profile", *SEGMENT_FLAGS, "active")
        .agg(count("*").alias("wallets"), *sum_exprs)
    )
    grouping_sets = [
        ["day", "profile", *flags]
        for size in range(len(SEGMENT_FLAGS) + 1)
        for flags in combinations(SEGMENT_FLAGS, size)
    ]
    return (
        profiles.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            F.max("wallets").alias("wallets"),
            F.max("active").alias("active"),
            *sum_exprs,
        )
        .groupBy("day", *SEGMENT_FLAGS)
        .agg(
            F.sum("wallets").alias("users"),
            F.sum(col("wallets") * col("active")).alias("active_users"),
            *sum_exprs,
        )
    )
