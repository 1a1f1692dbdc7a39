"""Test non-obvious business rules on small inputs with hand-computed results."""

from decimal import Decimal

import pytest

from lendlake.plans import queries
from lendlake.settings import ZERO_ADDRESS
from tests.build import (
    ANN,
    BEN,
    COMPTROLLER,
    MARKET_A,
    MARKET_B,
    OTHER_ASSET,
    at,
    block_number_at,
    day,
    collect_sorted_rows,
    make_tx_hash,
)


def test_daily_price_uses_highest_priority_non_null_feed(spark, world):
    world.market(symbol="xOrlBTC")
    symbol_key = {"blockchain": None, "contract_address": None, "symbol": "BTC"}
    for day_num in range(5):
        world.price(day_num, 4.0, feed="last_resort", **symbol_key)
    for day_num in (1, 2, 3, 6):
        world.price(day_num, 3.0, feed="extra", blockchain=None)
    for day_num in (1, 2):
        world.price(day_num, 2.0, **symbol_key)
    for day_num, price in ((1, 0.0), (2, None), (5, None)):
        world.price(day_num, price)
    prices_df = world.datasets(spark, as_of=day(6)).market_prices
    assert collect_sorted_rows(prices_df, "day", "price", "price_source") == [
        (day(1), 0.0, "native"),
        (day(2), 2.0, "proxy"),
        (day(3), 3.0, "extra"),
        (day(4), 4.0, "last_resort"),
        (day(5), None, None),
    ]


def test_price_spike_is_replaced_with_benchmark_or_null(spark, world):
    world.market()
    for day_num, price in ((1, 1e6), (2, 2e6), (3, 2e6)):
        world.price(day_num, price, symbol="xOrlBTC")
    for day_num in (1, 2):
        world.price(
            day_num, 30_000.0, blockchain="bitcoin", contract_address=ZERO_ADDRESS
        )
    assert collect_sorted_rows(world.datasets(spark).market_prices, "day", "price") == [
        (day(1), 1e6),
        (day(2), 30_000.0),
        (day(3), None),
    ]


def test_market_incentive_ends_pool_wide_incentive_for_all_markets(spark, world):
    for market in (MARKET_A, MARKET_B):
        world.market(market)
        world.parameter(
            at(1), "comptroller", contract_address=market, new_comptroller=COMPTROLLER
        )
    for day_num, market, percent in (
        (1, None, 110),
        (3, MARKET_A, 120),
        (5, None, 106),
    ):
        world.price(day_num, 1.0)
        scope = {"contract_address": COMPTROLLER, "vtoken_address": market}
        world.parameter(at(day_num), "incentive", percent * 10**16, **scope)
    terms_df = queries.market_liquidation_terms(spark, world.datasets(spark))
    seize_shares = collect_sorted_rows(
        terms_df, "vtoken_address", "day", "liquidation_seize_share"
    )
    assert [share for *_, share in seize_shares] == [0.05, 0.1, 0.1, 0.05, 0.0, 0.03]


def test_unpriced_market_keeps_one_row_without_parameters(spark, world):
    world.market(underlying_token_address=OTHER_ASSET, blockchain="base", pool=None)
    world.rate(1, 2 * 10**14, blockchain="base")
    market_info_df = world.datasets(spark).market_info
    assert collect_sorted_rows(
        market_info_df, "pool", "day", "exchange_rate", "liquidation_seize_share"
    ) == [("core", None, None, 0.0)]


def test_deduplicates_borrows_only_in_some_source_families_and_never_mints(
    spark, world
):
    for family, amount in (
        ("core", 1),
        ("native", 1),
        ("multichain", 2),
        ("multichain", 2),
    ):
        for event_name in ("borrow", "mint"):
            world.event(
                at(1),
                event_name,
                amount,
                source_family=family,
                evt_tx_hash=make_tx_hash(0),
            )
    action_counts_df = (
        world.datasets(spark).lending_actions.groupBy("action", "amount").count()
    )
    assert collect_sorted_rows(action_counts_df) == [
        ("borrow", 1, 1),
        ("borrow", 2, 2),
        ("supply", 1, 2),
        ("supply", 2, 2),
    ]


def test_transfer_legs_are_created_only_for_wallets(spark, world):
    world.market()
    address_pairs = [(ANN, BEN), (ANN, ANN), (ZERO_ADDRESS, BEN), (None, MARKET_A)]
    for amount, parties in enumerate(address_pairs):
        world.transfer(at(1), *parties, amount)
    world.transfer(at(1), ANN, BEN, 9, blockchain="base")
    assert collect_sorted_rows(
        world.datasets(spark).transfer_legs, "amount_vtoken", "action", "user"
    ) == [
        (1, "transfer in", ANN),
        (1, "transfer out", ANN),
        (2, "transfer in", BEN),
    ]


def test_offsetting_flows_net_to_exactly_zero(spark, world):
    world.market()
    world.price(1, 1.0)
    for event_name, amount in (
        ("mint", 100_000),
        ("mint", 200_000),
        ("redeem", 300_000),
    ):
        world.event(at(1), event_name, amount)
        parties = (MARKET_A, ANN) if event_name == "mint" else (ANN, MARKET_A)
        world.transfer(at(1), *parties, Decimal(amount) / 10**6)
    for _ in range(2):
        world.event(at(1), "borrow", 9 * 10**37)
    activity_df = queries.user_daily_activity(spark, world.datasets(spark))
    assert collect_sorted_rows(
        activity_df, "net_daily_supply", "net_shares", "net_daily_borrow", "num_txs"
    ) == [(0.0, 0, pytest.approx(1.8e32), 5)]


def test_emode_end_block_is_exclusive_and_earlier_status_resumes(spark, world):
    world.market()
    world.status("emode", block_number=block_number_at(at(2)), emode_flag=1, pool_id=1)
    later_interval = {
        "block_number": block_number_at(at(3)),
        "next_update_block": block_number_at(at(4)),
    }
    world.status("emode", emode_flag=1, pool_id=2, **later_interval)
    for day_num in range(1, 5):
        world.event(at(day_num), "borrow", 1)
    world.event(at(5), "borrow", 1, blockchain="base")
    ledger_rows = collect_sorted_rows(
        world.datasets(spark).ledger, "evt_block_date", "emode_id"
    )
    assert [emode_id for _, emode_id in ledger_rows] == [0, 1, 2, 1, 0]


def test_positions_exclude_dust_balances_and_unpriced_days(spark, world):
    world.market()
    world.rate(1, 10**16)
    for day_num in (1, 3):
        world.price(day_num, 1.0)
    world.transfer(at(1), MARKET_A, ANN, "0.0004")
    world.transfer(at(1), MARKET_A, BEN, "0.0006")
    world.transfer(at(2), MARKET_A, BEN, "5")
    stats_df = world.datasets(spark, as_of=day(4)).user_stats
    assert collect_sorted_rows(
        stats_df, "user", "day", "supply_balance_usd", "num_txs"
    ) == [
        (BEN, day(1), 0.001, 0),
        (BEN, day(3), 5.001, None),
    ]
