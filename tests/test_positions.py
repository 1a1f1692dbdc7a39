"""Test shuffle volume and partition sizes of the daily position plans."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lendlake.operators import timelines
from lendlake.plans import positions
from lendlake.reports.wallets import segment_balance_breakdown
from lendlake.storage.scratch import materialize
from tests.build import MARKET_A, address, at, day, collect_sorted_rows
from tests.shuffles import count_shuffled_rows


def holders(spark, world, wallets: int, days: int):
    """Build datasets where each wallet mints 10 shares on day 1 and receives 5 more on day 3."""
    world.market()
    world.rate(1, 10**16)
    for day_num in range(1, days + 1):
        world.price(day_num, 1.0)
    for user in map(address, range(1000, 1000 + wallets)):
        world.event(at(1), "mint", 10**7, shares=10**9, user_address=user)
        world.transfer(at(1), MARKET_A, user, 10)
        world.transfer(at(3), MARKET_A, user, 5)
    return world.datasets(spark, as_of=day(days))


def test_running_totals_reuse_debt_merge_shuffle(spark, world):
    datasets = holders(spark, world, wallets=5, days=3)
    activity_df = materialize(
        positions.aggregate_daily_activity(datasets.ledger_entries), "activity"
    )
    debts_df = activity_df.filter("num_txs = 1").selectExpr(
        "blockchain", "vtoken_address", "user", "day + 1 AS day", "7 AS account_borrows"
    )
    intervals_df = positions.position_stretches(activity_df, debts_df)
    assert count_shuffled_rows(intervals_df, "user") == 15
    assert set(
        collect_sorted_rows(
            intervals_df, "day", "state.shares", "state.total_supply", "debt.raw"
        )
    ) == {
        (day(1), 10, 10, None),
        (day(2), 10, 10, 7),
        (day(3), 15, 10, 7),
    }


def test_daily_activity_shuffles_each_entry_at_most_once(spark, world):
    entries_df = materialize(
        holders(spark, world, wallets=5, days=3).ledger_entries, "entries"
    )
    activity_df = positions.aggregate_daily_activity(entries_df)
    assert count_shuffled_rows(activity_df, "user") <= entries_df.count()
    assert set(collect_sorted_rows(activity_df, "day", "num_txs", "net_shares")) == {
        (day(1), 1, 10),
        (day(3), 0, 5),
    }


def test_partitions_are_sized_by_expanded_row_count(spark, world, monkeypatch):
    monkeypatch.setattr(timelines, "DAYS_PER_TASK", 500, raising=False)
    stats_df = holders(spark, world, wallets=400, days=50).user_stats
    partition_counts_df = stats_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1250
    totals_df = segment_balance_breakdown(stats_df).filter(col("day") == day(50))
    assert set(collect_sorted_rows(totals_df, "users", "positions", "supply_usd")) == {
        (400, 400, 6000)
    }
