"""Tests for building, refreshing and repairing the four warehouse tables.

Expected values are calculated by hand for one market and one user.
"""

import shutil

import pytest
from pytest import approx

from lendlake.audits.queries import warehouse_table_checks
from lendlake.audits.tables import check_tables
from lendlake.jobs.warehouse import TABLES, TableOutcome, RunFailed, Warehouse
from lendlake.plans import ledger
from lendlake.settings import DEFAULTS
from lendlake.sources.inputs import Inputs
from lendlake.sources.schemas import SchemaError
from lendlake.storage.tables import Table
from tests.build import (
    ANN,
    COMPTROLLER,
    MARKET_A,
    RawDataBuilder,
    at,
    day,
    collect_sorted_rows,
)
from tests.faults import files_by_partition, inject_crash_once
from tests.shuffles import capture_writes, count_shuffled_rows


def build_three_day_data() -> RawDataBuilder:
    builder = RawDataBuilder()
    builder.market()
    for day_number, price in ((1, 2.0), (2, 2.5), (3, 2.0)):
        builder.price(day_number, price)
    builder.rate(1, 20 * 10**13)
    builder.rate(1, 22 * 10**13)
    builder.rate(2, 0, call_success=False)
    builder.parameter(at(1), "reserve_factor", 10**17)
    builder.parameter(at(1), "comptroller", new_comptroller=COMPTROLLER)
    builder.parameter(at(1), "incentive", 11 * 10**17, contract_address=COMPTROLLER)
    builder.event(at(1), "mint", 105 * 10**6, shares=5000 * 10**8)
    builder.transfer(at(1), MARKET_A, ANN, 5000)
    builder.event(at(2, "12:00:59"), "borrow", 40 * 10**6, account_borrows=40 * 10**6)
    builder.minute_price(at(2), 2.6)
    builder.accrual(at(2), 40 * 10**6, 0)
    builder.accrual(at(2), 42 * 10**6, 2 * 10**6)
    builder.event(at(3), "repay", 10 * 10**6, account_borrows=32 * 10**6)
    builder.event(at(3), "redeem", 21 * 10**6, shares=1000 * 10**8)
    builder.transfer(at(3), ANN, MARKET_A, 1000)
    return builder


def build_five_day_data_with_late_transfer() -> RawDataBuilder:
    builder = build_three_day_data()
    for day_number in (4, 5):
        builder.price(day_number, 1.0)
        builder.accrual(at(day_number), 32 * 10**6, 10 * 10**6)
    builder.transfer(at(2), MARKET_A, ANN, 1000, ingested_at=at(5))
    return builder


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("built")
    outcomes = Warehouse(spark, str(warehouse_dir)).run(
        build_three_day_data().inputs(spark), DEFAULTS.on(day(3))
    )
    assert outcomes == dict.fromkeys(TABLES, TableOutcome.BUILT)
    return warehouse_dir


@pytest.fixture
def warehouse(spark, built, tmp_path):
    return Warehouse(spark, str(shutil.copytree(built, tmp_path / "warehouse")))


def list_warehouse_files(warehouse):
    return {
        table_name: files_by_partition(table)
        for table_name, table in warehouse.tables.items()
    }


def collect_daily_values(warehouse, table_name, column):
    return [
        value
        for _, value in collect_sorted_rows(warehouse.read(table_name), "day", column)
    ]


@pytest.mark.parametrize(
    ("table", "column", "values"),
    [
        ("daily_market_info", "exchange_rate", [0.021] * 3),
        ("daily_market_info", "reserve_factor", [0.1] * 3),
        ("daily_market_info", "liquidation_seize_share", [0.05] * 3),
        ("daily_market_stats", "usd_supply", [210, 262.5, 168]),
        ("daily_market_stats", "token_borrows", [None, 41, 41]),
        ("daily_market_stats", "usd_liquidity", [None, 160, 86]),
        ("daily_market_stats", "reserve_revenue", [0, 0.5, 0]),
        ("daily_market_stats", "reserve_revenue_acum", [0, 0.5, 0.5]),
        ("daily_user_stats", "num_txs", [1, 1, 2]),
        ("daily_user_stats", "net_daily_flow", [105, 0, -21]),
        ("daily_user_stats", "supply_balance_usd", [210, 262.5, 168]),
        ("daily_user_stats", "borrow_balance_usd", [None, 100, 64]),
        ("daily_user_stats", "active", [1, 0, 1]),
        ("daily_user_stats", "active_borrow", [0, 1, 0]),
    ],
)
def test_daily_values(warehouse, table, column, values):
    assert collect_daily_values(warehouse, table, column) == approx(values)


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.create_views()
    assert (
        spark.sql("SELECT max(usd_supply) FROM daily_market_stats").first()[0] == 262.5
    )


def test_ledger_values(warehouse):
    columns = ["evt_block_date", "action", "price", "amount_usd", "amount_vtoken"]
    assert collect_sorted_rows(warehouse.read("all_user_transactions"), *columns) == [
        (day(1), "supply", 2.0, 210, 5000e8),
        (day(1), "transfer in", 2.0, None, 5000),
        (day(2), "borrow", 2.6, 104, None),
        (day(3), "redeem", 2.0, 42, 1000e8),
        (day(3), "repay", 2.0, 20, None),
        (day(3), "transfer out", 2.0, None, 1000),
    ]


def test_rerun_completes_failed_refresh_and_repair_backfills_old_partitions(
    spark, warehouse, monkeypatch
):
    inputs = build_five_day_data_with_late_transfer().inputs(spark)
    settings = DEFAULTS.on(day(5))
    files_before = list_warehouse_files(warehouse)
    inject_crash_once(monkeypatch, Table, "replace_partitions", after_calls=1)
    with pytest.raises(RunFailed):
        warehouse.run(inputs, settings)
    warehouse.tables["all_user_transactions"].clear([day(3)])

    assert warehouse.run(inputs, settings) == dict.fromkeys(
        TABLES, TableOutcome.REFRESHED
    )
    for table_name, files in list_warehouse_files(warehouse).items():
        unchanged = {
            partition
            for partition in files
            if files[partition] == files_before[table_name].get(partition)
        }
        assert unchanged == {str(day(1)), str(day(2))}
    revenue = collect_daily_values(
        warehouse, "daily_market_stats", "reserve_revenue_acum"
    )
    assert revenue == approx([0, 0.5, 0.5, 1.5, 2.5])
    assert collect_daily_values(
        warehouse, "daily_user_stats", "supply_balance"
    ) == approx([105, 105, 84, 84, 84])
    assert collect_daily_values(warehouse, "daily_user_stats", "total_borrow") == [
        0,
        40,
        40,
        40,
        40,
    ]

    assert collect_sorted_rows(
        warehouse.repair(inputs, settings), "table_name", "day"
    ) == [
        ("all_user_transactions", day(2)),
        *[("daily_user_stats", day(day_number)) for day_number in range(2, 6)],
    ]
    repaired_balances = collect_daily_values(
        warehouse, "daily_user_stats", "supply_balance"
    )
    assert repaired_balances == approx([105, 126, 105, 105, 105])


def test_incremental_refresh_writes_same_positions_as_full_build(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    inputs = Inputs.from_folder(spark, sample_dir)
    warehouse.run(inputs, DEFAULTS)
    refresh_filter = f"day >= '{DEFAULTS.refresh_start}'"
    full_build_rows = collect_sorted_rows(
        warehouse.read("daily_user_stats").filter(refresh_filter)
    )
    warehouse.run(inputs, DEFAULTS)
    assert (
        collect_sorted_rows(warehouse.read("daily_user_stats").filter(refresh_filter))
        == full_build_rows
    )
    files_before = list_warehouse_files(warehouse)
    assert warehouse.repair(inputs, DEFAULTS).isEmpty()
    assert list_warehouse_files(warehouse) == files_before


def test_table_checks_detect_partition_written_twice(spark, warehouse):
    table = warehouse.tables["daily_market_stats"]
    table.append(table.read([day(2)]))
    checks_df = warehouse_table_checks(
        spark, warehouse.datasets(build_three_day_data().inputs(spark), DEFAULTS)
    )
    failed_checks = collect_sorted_rows(
        checks_df.filter("failing_rows > 0"), "table_name", "rule", "failing_rows"
    )
    assert failed_checks == [("daily_market_stats", "repeated_key", 1)]


def test_selected_table_is_rebuilt_from_stored_upstream_tables(spark, warehouse):
    builder = build_five_day_data_with_late_transfer()
    files_before = list_warehouse_files(warehouse)
    builder.event(at(5), "borrow", 10**6)
    table_name = "all_user_transactions"
    warehouse.run(
        builder.inputs(spark), DEFAULTS.on(day(5)), [table_name], full_refresh=True
    )
    files_after = list_warehouse_files(warehouse)
    assert [table for table in TABLES if files_after[table] != files_before[table]] == [
        table_name
    ]
    amounts = collect_sorted_rows(
        warehouse.read(table_name), "evt_block_date", "amount_usd"
    )
    assert len(amounts) == 8
    assert amounts[-1] == (day(5), None)


def test_tables_downstream_of_failed_table_are_skipped(spark, warehouse, monkeypatch):
    inject_crash_once(monkeypatch, ledger, "entries")
    with pytest.raises(RunFailed) as exc_info:
        warehouse.run(
            build_three_day_data().inputs(spark), DEFAULTS.on(day(3)), list(TABLES)[1:]
        )
    assert exc_info.value.outcomes == {
        "all_user_transactions": TableOutcome.FAILED,
        "daily_market_stats": TableOutcome.REFRESHED,
        "daily_user_stats": TableOutcome.SKIPPED,
    }


def test_nothing_is_written_for_invalid_table_selection_or_input_schema(
    spark, world, tmp_path
):
    empty_warehouse = Warehouse(spark, str(tmp_path))
    inputs = world.inputs(spark)
    with pytest.raises(ValueError, match="unknown tables"):
        empty_warehouse.run(inputs, DEFAULTS, ["daily_market_info", "weekly_stats"])
    with pytest.raises(ValueError, match="needs all_user_transactions"):
        empty_warehouse.run(inputs, DEFAULTS, ["daily_market_info", "daily_user_stats"])
    with pytest.raises(SchemaError, match="borrower_fees"):
        empty_warehouse.run(Inputs(lambda name: inputs[name].drop("fee_day")), DEFAULTS)
    assert not list(tmp_path.iterdir())


def test_repair_writes_daily_positions_once_without_shuffling_them(
    spark, warehouse, monkeypatch
):
    written_dfs = capture_writes(monkeypatch, "supply_balance_usd")
    warehouse.repair(
        build_five_day_data_with_late_transfer().inputs(spark), DEFAULTS.on(day(5))
    )
    assert [count_shuffled_rows(df, "user") for df in written_dfs] == [0]
    repaired_balances = collect_daily_values(
        warehouse, "daily_user_stats", "supply_balance"
    )
    assert repaired_balances == approx([105, 126, 105, 105, 105])


def test_rebuilt_ledger_is_not_shuffled_after_pricing(spark, warehouse, monkeypatch):
    table_name = "all_user_transactions"
    rows_before = collect_sorted_rows(warehouse.read(table_name))
    written_dfs = capture_writes(monkeypatch, "amount_usd")
    warehouse.run(
        build_three_day_data().inputs(spark),
        DEFAULTS.on(day(3)),
        [table_name],
        full_refresh=True,
    )
    assert [count_shuffled_rows(df, "amount_usd") for df in written_dfs] == [0]
    assert collect_sorted_rows(warehouse.read(table_name)) == rows_before


def test_table_checks_shuffle_only_potential_duplicate_keys(spark):
    user_stats_df = spark.range(1003).selectExpr(
        "'bnb' AS blockchain",
        "'market' AS vtoken_address",
        "string(nullif(id % 1000, 0)) AS user",
        "DATE '2023-10-01' AS day",
        "id - 2.0D AS supply_balance",
        "1.0D AS supply_balance_usd",
    )
    checks_df = check_tables({"daily_user_stats": user_stats_df})
    assert count_shuffled_rows(checks_df, "user") <= 6
    assert collect_sorted_rows(checks_df, "rule", "failing_rows", "row_count") == [
        ("negative_balance", 2, 1003),
        ("repeated_key", 3, 1003),
        ("unvalued_balance", 0, 1003),
    ]
