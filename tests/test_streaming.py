"""Tests for streaming jobs with late data, duplicate records and micro-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from lendlake.storage.tables import Table
from lendlake.streaming.balances import ShareBalances
from lendlake.streaming.candles import PriceCandles
from lendlake.streaming.deposits import DepositMatch
from lendlake.streaming.events import EventIngest, PricedActions
from lendlake.streaming.markets import AccrualDays, MarketFlows
from lendlake.streaming.sessions import WalletSessions
from tests.build import (
    ANN,
    BEN,
    MARKET_A,
    MARKET_B,
    at,
    day,
    collect_sorted_rows,
    make_tx_hash,
)
from tests.faults import files_by_partition, inject_crash_once


def test_ingest_deduplicates_logs_and_quarantines_invalid_events(
    world, make_job, deliver
):
    recent_event, same_tx_event = (
        world.event(at(60), "mint", 0, evt_tx_hash=make_tx_hash(0)) for _ in range(2)
    )
    late_event = world.event(at(1), "mint", 1)
    invalid_event = world.event(at(1), "mint", 2, source_family="delegate")
    job = make_job(EventIngest)
    deliver(job, user_events=[recent_event, recent_event, invalid_event])
    deliver(job, user_events=[late_event, same_tx_event, recent_event, invalid_event])
    assert collect_sorted_rows(job.read(), "day", "amount") == [
        (day(1), 1),
        (day(60), 0),
        (day(60), 0),
    ]
    assert collect_sorted_rows(job.table("strays").read(), "amount") == [(2,)]


def test_small_files_are_compacted_between_batches(world, make_job, deliver):
    events = [world.event(at(1), "mint", amount) for amount in (1, 2)]
    job = make_job(EventIngest)
    job.batches_per_compaction = 2
    for batch in (events[:1], events[1:], events):
        deliver(job, user_events=batch)
    assert collect_sorted_rows(job.read(), "amount") == [(1,), (2,)]
    assert len(job.read().inputFiles()) == 1


def test_actions_use_prices_available_at_processing_time(
    world, make_job, deliver, tmp_path
):
    world.price(1, 2.0)
    world.minute_price(at(1), 3.0)
    world.minute_price(at(1), 3.0)
    first_batch = [
        world.event(event_time, "borrow", 10**6)
        for event_time in (at(1), at(1, "13:00"), at(2))
    ]
    job = make_job(PricedActions)
    deliver(job, user_events=first_batch)

    world.price(2, 5.0)
    world.write(tmp_path / "static")
    mint_behalf_event = world.event(at(2, "13:00"), "mint_behalf", 10**6, receiver=BEN)
    deliver(job, user_events=[*first_batch, mint_behalf_event])
    assert [
        row[1:]
        for row in collect_sorted_rows(
            job.read(), "evt_block_time", "user", "amount_usd"
        )
    ] == [
        (ANN, 3.0),
        (ANN, 2.0),
        (ANN, None),
        (BEN, 5.0),
    ]


def test_unknown_event_type_is_priced_with_null_action(world, make_job, deliver):
    world.price(1, 2.0)
    job = make_job(PricedActions)
    deliver(job, user_events=[world.event(at(1), "flash_loan", 10**6)])
    assert collect_sorted_rows(job.read(), "action", "amount_usd") == [(None, 2.0)]


def test_late_event_updates_four_sliding_windows_across_midnight(
    world, make_job, deliver
):
    deposit = world.event(at(2, "00:15"), "mint", 10)
    job = make_job(MarketFlows)
    deliver(job, user_events=[deposit, world.event(at(2, "00:15"), "repay", 0)])
    deliver(job, user_events=[deposit, world.event(at(2, "00:14:59"), "borrow", 3)])
    assert collect_sorted_rows(
        job.read(), "window_start", "event_count", "net_cash_flow"
    ) == [
        (at(1, "23:15"), 1, -3),
        (at(1, "23:30"), 2, 7),
        (at(1, "23:45"), 2, 7),
        (at(2, "00:00"), 2, 7),
        (at(2, "00:15"), 1, 10),
    ]


def test_late_accrual_updates_only_its_day_partition(world, make_job, deliver):
    closing_accrual = world.accrual(at(1, "23:00"), 40, 1)
    job = make_job(AccrualDays)
    deliver(job, accruals=[closing_accrual, world.accrual(at(80), 5, 5)])
    recent_files = files_by_partition(job.table("days"))[str(day(80))]
    deliver(job, accruals=[closing_accrual, world.accrual(at(1), 10, 2)])
    assert [row[2:] for row in collect_sorted_rows(job.read())] == [
        (day(1), 3, 30, 4, 40),
        (day(80), 1, 5, 5, 5),
    ]
    assert files_by_partition(job.table("days"))[str(day(80))] == recent_files


@pytest.mark.parametrize("step", ["rewrite", "_clear_folders", "append"])
def test_balances_apply_batch_exactly_once_after_crash(
    world, make_job, deliver, monkeypatch, step
):
    mint_transfer = world.transfer(at(5), MARKET_A, ANN, 10)
    job = make_job(ShareBalances)
    deliver(job, token_transfers=[mint_transfer])

    second_batch = [
        mint_transfer,
        world.transfer(at(1), ANN, BEN, 4),
        world.transfer(at(9), BEN, BEN, 1),
    ]
    inject_crash_once(monkeypatch, Table, step)
    with pytest.raises(StreamingQueryException):
        deliver(job, token_transfers=second_batch)
    deliver(job)
    assert [row[2:] for row in collect_sorted_rows(job.read())] == [
        (ANN, 6, 2, at(1), at(5)),
        (BEN, 4, 3, at(1), at(9)),
    ]


def test_deposits_and_transfers_match_regardless_of_arrival_order(
    world, make_job, deliver
):
    amounts = {1: "1", 2: "2", 3: "3.00000001"}
    deposits = [
        world.event(at(n), "mint", 1, shares=n * 10**8, evt_tx_hash=make_tx_hash(n))
        for n in amounts
    ]
    transfers = [
        world.transfer(
            at(n), MARKET_A, ANN, amount, tx_hash=make_tx_hash(n), evt_index=n
        )
        for n, amount in amounts.items()
    ]
    job = make_job(DepositMatch)
    deliver(job, user_events=deposits[:1], token_transfers=transfers[1:])
    assert collect_sorted_rows(job.read(), "matching_transfers") == [(0,)]
    deliver(job, user_events=deposits, token_transfers=transfers)
    assert collect_sorted_rows(
        job.read(), "evt_tx_hash", "matching_transfers", "first_transfer_index"
    ) == [
        (make_tx_hash(1), 1, 1),
        (make_tx_hash(2), 1, 2),
        (make_tx_hash(3), 0, None),
    ]


def test_batch_rematches_only_deposits_in_affected_transactions(
    world, make_job, deliver
):
    deposits = [world.event(at(1), "mint", 1, shares=10**8) for _ in range(50)]
    matching_transfer = world.transfer(
        at(1), MARKET_A, ANN, 1, tx_hash=deposits[0]["evt_tx_hash"]
    )
    job = make_job(DepositMatch)
    deliver(job, user_events=deposits)
    deliver(job, token_transfers=[matching_transfer])
    assert job.table("deposits").read().count() == 51
    assert collect_sorted_rows(job.read().groupBy("matching_transfers").count()) == [
        (0, 49),
        (1, 1),
    ]


def test_late_event_merges_two_sessions_across_midnight(world, make_job, deliver):
    initial_events = [
        world.event(event_time, "mint", 1)
        for event_time in (at(1, "23:20"), at(2, "00:20"))
    ]
    job = make_job(WalletSessions)
    deliver(
        job, user_events=[*initial_events, world.event(at(2, "00:50:01"), "mint", 0)]
    )
    assert job.read().count() == 3
    late_event = world.event(at(1, "23:50"), "borrow", 1, contract_address=MARKET_B)
    deliver(job, user_events=[*initial_events, late_event])
    assert [row[2:] for row in collect_sorted_rows(job.read())] == [
        (at(1, "23:20"), at(2, "00:20"), 3, 1, 2),
        (at(2, "00:50:01"), at(2, "00:50:01"), 1, 0, 1),
    ]


def test_candles_ignore_arrival_order_duplicates_and_invalid_prices(
    world, make_job, deliver
):
    prices = [2.0, 9.0, 1.0, 3.0, float("nan"), None, 2e6]
    ticks = [
        world.minute_price(at(1, f"10:0{minute}"), price, symbol="xOrlBTC")
        for minute, price in enumerate(prices)
    ]
    job = make_job(PriceCandles)
    deliver(job, prices_minute=ticks[2:] * 2)
    deliver(job, prices_minute=ticks[:3])
    assert [row[2:] for row in collect_sorted_rows(job.read())] == [
        (at(1, "10:00"), 2.0, 9.0, 1.0, 3.0, 4)
    ]
