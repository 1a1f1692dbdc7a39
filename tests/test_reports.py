"""Test reports and audits against hand-computed results."""

from datetime import date

import pytest

from lendlake.audits import queries as audits
from lendlake.plans import queries as plans
from lendlake.reports import queries as reports
from tests.build import (
    ANN,
    BEN,
    CAT,
    MARKET_A,
    MARKET_B,
    address,
    at,
    day,
    collect_sorted_rows,
    make_tx_hash,
)


def test_outflow_window_excludes_events_exactly_24_hours_earlier(spark, world):
    world.event(at(1), "redeem", 10)
    world.event(at(1, "12:00:01"), "redeem", 1, user_address=BEN)
    world.event(at(2), "redeem", 20)
    world.event(at(2), "mint", 5)
    [peak] = collect_sorted_rows(reports.peak_outflows(spark, world.datasets(spark)))
    assert peak[2:] == (at(2), 16, 21, 2)


def test_capital_migration_matches_first_strictly_later_supply_within_one_hour(
    spark, world
):
    def add_supply(user, time_of_day, market):
        world.event(
            at(1, time_of_day), "mint", 1, user_address=user, contract_address=market
        )

    for user in (ANN, BEN, CAT):
        world.event(at(1), "redeem", 1, user_address=user)
    for time_of_day, market in (
        ("12:00", MARKET_A),
        ("13:00", address(0xC)),
        ("13:00", MARKET_B),
    ):
        add_supply(ANN, time_of_day, market)
    add_supply(BEN, "13:00:01", MARKET_B)
    add_supply(CAT, "12:01", MARKET_A)
    add_supply(CAT, "12:02", MARKET_B)
    migrations = collect_sorted_rows(
        reports.capital_migration(spark, world.datasets(spark))
    )
    assert migrations == [("bnb", MARKET_A, "bnb", MARKET_B, 1, 1, 3600.0)]


def test_overselling_does_not_consume_later_lots(spark, world):
    world.market()
    for day_num, shares in ((1, 10), (2, 5), (4, -12), (6, -9), (8, 7)):
        parties = (MARKET_A, ANN) if shares > 0 else (ANN, MARKET_A)
        world.transfer(at(day_num), *parties, abs(shares))
    lots = collect_sorted_rows(
        reports.share_holding_periods(spark, world.datasets(spark))
    )
    assert [lot[3:] for lot in lots] == [
        (day(1), day(4), 10, 3),
        (day(2), day(4), 2, 2),
        (day(2), day(6), 3, 4),
        (day(8), None, 7, None),
    ]


def test_loan_episode_opens_on_positive_debt_and_closes_on_full_repayment(spark, world):
    events = [
        ("repay", 1, 0),
        ("borrow", 10, 10),
        ("borrow", 5, 16),
        ("repay", 2, None),
    ]
    events += [("repay", 17, 0), ("repay", 1, 0), ("repay", 3, 4)]
    for day_num, (event_name, amount, debt) in enumerate(events, 1):
        world.event(at(day_num), event_name, amount, account_borrows=debt)
    world.tables["user_events"] *= 2
    loans = collect_sorted_rows(reports.loan_episodes(spark, world.datasets(spark)))
    assert [loan[3:] for loan in loans] == [
        (1, at(2), at(5), 3, 16, 15, 17),
        (2, at(7), None, 1, 4, 0, 3),
    ]


def test_exactly_half_of_shares_is_not_a_majority(spark, world):
    world.market()
    for user, shares in ((ANN, 50), (BEN, 30), (CAT, 20)):
        world.transfer(at(92), address(0x999), user, shares)
    [row] = collect_sorted_rows(
        reports.supply_concentration(spark, world.datasets(spark))
    )
    assert row[2:] == (day(92), 3, 100, 1.0, pytest.approx(0.38), pytest.approx(0.2), 2)


def test_time_weighted_shares_clamp_negative_balances_to_zero(spark, world):
    world.market()
    world.transfer(at(32, "00:00"), BEN, ANN, 30)
    world.transfer(at(52, "00:00"), MARKET_A, BEN, 60)
    shares = collect_sorted_rows(
        reports.time_weighted_shares(spark, world.datasets(spark))
    )
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    assert [row[2:] for row in shares] == [
        (ANN, november, 30, 0.75),
        (ANN, december, 30, 0.5),
        (BEN, november, 10, 0.25),
        (BEN, december, 30, 0.5),
    ]


def test_row_ingested_exactly_at_last_run_start_is_reported_as_missed(spark, world):
    for ingested_at in (at(3, "02:59:59"), at(3, "03:00"), at(0)):
        world.event(at(1), "mint", 1, ingested_at=ingested_at)
    report = collect_sorted_rows(
        audits.late_arrival_report(spark, world.datasets(spark))
    )
    assert report == [("user_events", day(1), 3, 1, 3, 39 * 3600)]


def test_user_fees_use_latest_covering_interval_and_preserve_gaps(spark, world):
    world.fee(1, next_update_day=day(4), interest_paid=1.0, cum_interest_paid=1.0)
    world.fee(2, next_update_day=day(3), interest_paid=2.0)
    world.fee(5, interest_paid=4.0, cum_interest_paid=7.0)
    fees_df = plans.user_fees(spark, world.datasets(spark, as_of=day(6)))
    assert collect_sorted_rows(
        fees_df, "day", "daily_interest_paid", "cum_interest_paid"
    ) == [
        (day(1), 1, 1),
        (day(2), 2, 0),
        (day(3), 0, 1),
        (day(5), 4, 7),
        (day(6), 0, 7),
    ]


def test_implied_exchange_rate_does_not_require_price(spark, world):
    world.market()
    world.rate(1, 2 * 10**16)
    world.event(at(3), "mint", 3 * 10**6, shares=10**8)
    [row] = collect_sorted_rows(
        audits.implied_exchange_rate_audit(spark, world.datasets(spark))
    )
    assert row[2:] == (day(3), 1, 3.0, 2.0, 0.5)


def test_accrued_debt_applies_each_strictly_later_accrual_once(spark, world):
    world.event(at(1), "borrow", 1, account_borrows=100, evt_index=5)
    world.event(at(3), "borrow", 1, account_borrows=10**37, user_address=BEN)
    world.event(at(1), "repay", 1, account_borrows=0, user_address=CAT)
    world.accrual(at(1), 20, 10, evt_index=5)
    world.accrual(at(1), 11 * 10**36, 10**36, evt_index=6)
    world.accrual(at(2), 30, 10)
    world.accrual(at(2), 10, 10)
    world.tables["accruals"] *= 2
    debts_df = reports.accrued_borrower_debt(spark, world.datasets(spark))
    actual = collect_sorted_rows(debts_df, "user", "accruals_applied", "accrued_debt")
    assert actual == [(ANN, 2, pytest.approx(165)), (BEN, 0, 1e37)]


def test_settlement_is_valued_only_when_all_seizures_are_priced(spark, world):
    world.market()
    world.market(MARKET_B)
    world.price(1, 2.0)
    world.rate(1, 10**16)
    for tx_num in (901, 902, 903):
        world.liquidation(
            at(1), evt_tx_hash=make_tx_hash(tx_num), repay_amount_usd=20.0
        )
    for tx_num, market in ((901, MARKET_A), (902, MARKET_B)):
        world.transfer(at(1), ANN, BEN, 10, tx_hash=make_tx_hash(tx_num))
        world.transfer(
            at(1), ANN, CAT, 1, tx_hash=make_tx_hash(tx_num), contract_address=market
        )
    for table_name in ("liquidations", "token_transfers"):
        world.tables[table_name] *= 2
    settlements_df = reports.liquidation_settlements(spark, world.datasets(spark))
    assert collect_sorted_rows(
        settlements_df,
        "evt_tx_hash",
        "seizure_count",
        "liquidator",
        "realized_incentive",
    ) == [
        (make_tx_hash(901), 2, BEN, 1.1),
        (make_tx_hash(902), 2, BEN, None),
        (make_tx_hash(903), 0, None, None),
    ]


def test_supply_change_attribution_spans_unpriced_days(spark, world):
    world.market()
    for day_num, price in ((1, 2.0), (3, 3.0), (4, 3.0)):
        world.price(day_num, price)
    for day_num, rate, shares in ((1, 10**16, 10), (2, 15 * 10**15, 4)):
        world.rate(day_num, rate)
        world.event(at(day_num), "mint", 1, shares=shares * 10**8)
    attributions = collect_sorted_rows(
        reports.supply_change_attribution(spark, world.datasets(spark))
    )
    assert [row[2:] for row in attributions] == [
        (day(1), None, 20, 20, 0, 0),
        (day(3), day(1), 63, 18, 15, 10),
        (day(4), day(3), 63, 0, 0, 0),
    ]
