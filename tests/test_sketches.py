"""Test sketch estimates against exact counts, with enough wallets to exceed sketch capacity."""

from itertools import combinations

import pytest

from lendlake.definitions import build_definition_sql
from lendlake.sketches import queries, sizes, wallets
from tests.build import day
from tests.compare import run_sql


def test_weekly_and_monthly_wallet_estimates_merge_daily_sketches(spark):
    actions_df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 'bnb', 'base') AS blockchain",
        "string(id div 4) AS user",
        f"date_add(DATE '{day(29)}', int(id div 100000)) AS evt_block_time",
    )
    estimates = wallets.estimate_active_wallets(
        wallets.build_daily_wallet_sketches(actions_df)
    ).collect()
    expected = {("day", day(day_num)): 25_000 for day_num in range(29, 33)}
    expected |= {("week", day(23)): 25_000, ("week", day(30)): 75_000}
    expected |= {("month", day(1)): 75_000, ("month", day(32)): 25_000}
    for chain in ("bnb", "base", None):
        actual = {
            tuple(row[1:3]): row.approx_users
            for row in estimates
            if row.blockchain == chain
        }
        assert actual == pytest.approx(expected, rel=0.03)


def test_stored_sketches_are_exact_at_low_cardinality(spark, awkward_dir):
    estimates_df = (
        queries.approx_active_wallets(spark, awkward_dir)
        .where("period = 'day'")
        .dropna()
    )
    actions_pdf = run_sql(
        build_definition_sql("lending_actions"), awkward_dir
    ).to_pandas()
    expected = actions_pdf.groupby(
        ["blockchain", actions_pdf.evt_block_time.dt.date]
    ).user.nunique()
    assert {
        (row[0], row[2]): row[3] for row in estimates_df.collect()
    } == expected.to_dict()


def test_estimates_wallet_overlap_for_every_market_pair(spark):
    market_users = {
        ("base", "z"): range(0, 90_000),
        ("bnb", "a"): range(60_000, 200_000),
        ("bnb", "b"): range(89_990, 90_010),
        ("bnb", "c"): range(500_000, 500_001),
    }
    selects = [
        f"SELECT '{chain}' blockchain, '{market}' vtoken_address, string(id) AS user "
        f"FROM range({ids.start}, {ids.stop})"
        for (chain, market), ids in market_users.items()
    ]
    estimates = sorted(
        wallets.estimate_market_overlap(
            spark.sql(" UNION ALL ".join(selects))
        ).collect()
    )
    assert [(row[:2], row[2:4]) for row in estimates] == list(
        combinations(market_users, 2)
    )
    for row in estimates:
        users_a = set(market_users[row[:2]])
        users_b = set(market_users[row[2:4]])
        union_size = len(users_a | users_b)
        assert row[4:] == pytest.approx(
            (len(users_a & users_b), union_size), abs=0.04 * union_size
        )


def test_finds_heavy_senders_in_long_tailed_distribution(spark):
    sender_sql = "CASE WHEN id % 3 = 0 THEN 'router' WHEN id % 99 = 1 THEN 'bot' "
    sender_sql += "WHEN id % 201 = 2 THEN 'regular' ELSE string(id) END"
    transfers_df = spark.range(300_000).selectExpr(
        "'bnb' AS blockchain", f"{sender_sql} AS from_address"
    )
    actual = {
        row.sender: row.approx_transfers
        for row in sizes.find_heavy_senders(transfers_df).collect()
    }
    assert actual == pytest.approx({"router": 100_000, "bot": 3_031}, abs=150)


def test_heavy_senders_ignore_transfers_with_null_sender(spark, data, data_dir):
    totals_sql = (
        "SELECT blockchain, count(from_address) AS n FROM token_transfers GROUP BY ALL"
    )
    expected = {
        tuple(row.values()) for row in run_sql(totals_sql, data_dir).to_pylist()
    }
    actual = queries.approx_heavy_senders(spark, data).collect()
    assert {(row.blockchain, row.chain_transfers) for row in actual} == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, data, data_dir):
    ledger_pdf = run_sql(
        build_definition_sql("all_user_transactions"), data_dir
    ).to_pandas()
    finite_pdf = ledger_pdf[ledger_pdf.amount_usd.abs() < float("inf")]
    values_by_group = (
        finite_pdf.groupby(["chain", "vtoken_address", "action"])
        .amount_usd.agg(sorted)
        .to_dict()
    )
    for row in queries.approx_action_size_quantiles(spark, data).collect():
        values = values_by_group.pop(row[:3])
        assert (row.action_count, row.max_usd) == (
            len(values),
            pytest.approx(values[-1]),
        )
        for percentile in (50, 90, 99):
            tolerance, target_rank = 0.002 * len(values) + 1, percentile / 100 * len(
                values
            )
            candidates = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert pytest.approx(row[f"p{percentile}_usd"]) in candidates
    assert not values_by_group
