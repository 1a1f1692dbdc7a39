from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lendlake.jobs.loading import load_input, load_inputs, load_minute_prices
from lendlake.plans.datasets import Datasets
from lendlake.settings import DEFAULTS, PriceSeries, Settings, SpikeRule
from lendlake.sources.inputs import Inputs
from lendlake.sources.schemas import SCHEMAS, SchemaError
from lendlake.sources.stacking import (
    SOURCE_PARTITION_COLUMNS,
    read_sources,
    get_source_schema,
)
from tests.build import BEN, MARKET_A, make_arrow_table, at, day, collect_sorted_rows


def write_source(base_dir, table_name, row, **type_overrides):
    """Write one row as a separate Parquet source. A type override of None omits the column."""
    partition_values = {
        name: row[name] for name in SOURCE_PARTITION_COLUMNS[table_name]
    }
    column_types = (
        get_source_schema(table_name, partition_values, DEFAULTS) | type_overrides
    )
    schema = {name: dtype for name, dtype in column_types.items() if dtype}
    source_dir = base_dir.joinpath(*partition_values.values())
    source_dir.mkdir(parents=True)
    arrow_table = make_arrow_table(schema, [{name: row.get(name) for name in schema}])
    pq.write_table(arrow_table, source_dir / "rows.parquet")


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, world):
    events_df = world.inputs(spark)["user_events"]
    invalid_df = events_df.drop("shares").withColumn(
        "amount", col("amount").cast("double")
    )
    with pytest.raises(
        SchemaError, match=r"amount is double, not decimal\(38,0\); shares is miss"
    ):
        Inputs(lambda name: invalid_df).validate(["user_events"])


def test_catalog_inputs_ignore_extra_columns_and_column_name_case(spark, world):
    world.market()
    markets_df = world.inputs(spark)["markets"].withColumnRenamed("vtoken", "vToken")
    markets_df.withColumn("note", lit("")).createOrReplaceGlobalTempView("markets")
    assert Inputs.from_catalog(spark, "global_temp")["markets"].columns == list(
        SCHEMAS["markets"]
    )


def test_input_filters_respect_time_boundaries(spark, world):
    world.market()
    world.transfer(at(1, "23:59:59"), None, None, 1, ingested_at=at(3, "03:00"))
    world.transfer(at(2, "00:00"), None, None, 2, ingested_at=at(3, "02:59:59"))
    inputs = world.inputs(spark)

    def collect_amounts(view):
        assert view["markets"].count() == 1
        return [
            amount
            for (amount,) in collect_sorted_rows(view["token_transfers"], "amount")
        ]

    assert collect_amounts(inputs.ingested_before(at(3, "03:00"))) == [2]
    assert (
        collect_amounts(inputs.dated_before(day(2)))
        == collect_amounts(inputs.dated_on([day(1)]))
        == [1]
    )
    assert collect_amounts(inputs.dated_from(day(2))) == [2]
    assert collect_amounts(inputs) == [1, 2]


def test_sources_with_different_schemas_are_unioned_into_one_table(
    spark, world, tmp_path
):
    allowed_contract = DEFAULTS.family_contracts["delegate"][0]
    world.event(at(1), "mint_behalf", 10**38 - 1, receiver=BEN, shares=5)
    multichain_fields = {"source_family": "multichain", "blockchain": "base"}
    world.event(at(2), "borrow", 0, account_borrows=1, **multichain_fields)
    world.event(
        at(2), "redeem", 3, source_family="delegate", contract_address=allowed_contract
    )
    expected = collect_sorted_rows(world.inputs(spark)["user_events"])
    world.event(at(3), "redeem", 4, source_family="delegator")
    for row in world.tables["user_events"]:
        write_source(tmp_path / "sources", "user_events", row)

    table = load_input(
        spark, f"{tmp_path}/sources", "user_events", str(tmp_path), DEFAULTS
    )
    assert (
        collect_sorted_rows(Inputs.from_folder(spark, str(tmp_path))["user_events"])
        == expected
    )
    assert len(table.location.children()) == 2


def test_only_some_incentive_sources_have_a_market_column(spark, world, tmp_path):
    pool_event = world.parameter(at(1), "incentive", 1, source_family="side_pool")
    market_event = world.parameter(
        at(1), "incentive", 2, source_family="core_pool", vtoken_address=MARKET_A
    )
    write_source(tmp_path, "parameter_events", pool_event)
    write_source(tmp_path, "parameter_events", market_event, vtoken_address="string")
    unioned_df = read_sources(spark, str(tmp_path), "parameter_events", DEFAULTS)
    assert collect_sorted_rows(unioned_df) == collect_sorted_rows(
        world.inputs(spark)["parameter_events"]
    )


def test_transfers_have_normalized_addresses_and_support_partition_pruning(
    spark, world, tmp_path
):
    sources_dir = tmp_path / "sources"
    table_name = "token_transfers"
    binary_row = world.transfer(
        at(2), bytes.fromhex(MARKET_A[2:]), None, 1, blockchain="base"
    )
    write_source(sources_dir, table_name, binary_row, from_address="binary")
    write_source(
        sources_dir, table_name, world.transfer(at(1), MARKET_A.upper(), None, 1)
    )
    load_input(spark, str(sources_dir), table_name, str(tmp_path), DEFAULTS)

    inputs = Inputs.from_folder(spark, str(tmp_path))
    senders = collect_sorted_rows(inputs[table_name], "blockchain", "from_address")
    assert senders == [("base", MARKET_A), ("bnb", MARKET_A)]
    # Corrupt the earlier partition so that the read fails unless it is pruned.
    (earlier_file,) = tmp_path.glob(f"*/day={day(1)}/*.parquet")
    earlier_file.write_bytes(b"not parquet")
    assert collect_sorted_rows(inputs.dated_from(day(2))[table_name], "blockchain") == [
        ("base",)
    ]


def test_source_missing_required_column_raises_schema_error(spark, world, tmp_path):
    write_source(
        tmp_path, "user_events", world.event(at(1), "repay", 1), account_borrows=None
    )
    with pytest.raises(SchemaError, match="core/repay: account_borrows is missing"):
        read_sources(spark, str(tmp_path), "user_events", DEFAULTS)


def test_empty_source_dir_loads_no_rows_and_missing_dir_raises(spark, tmp_path):
    (tmp_path / "sources").mkdir()
    load_input(spark, f"{tmp_path}/sources", "user_events", str(tmp_path), DEFAULTS)
    assert Inputs.from_folder(spark, str(tmp_path))["user_events"].isEmpty()
    with pytest.raises(FileNotFoundError):
        read_sources(spark, f"{tmp_path}/sauces", "user_events", DEFAULTS)


def test_read_sources_applies_configured_column_mapping_and_blockchain(
    spark, world, tmp_path
):
    world.event(at(1), "borrow", 7, account_borrows=9, blockchain="base")
    events_df = world.inputs(spark)["user_events"]
    column_mapping = {
        "user_address": "BORROWER",
        "amount": "borrowAmount",
        "account_borrows": "owed",
    }
    events_df.drop("blockchain").withColumnsRenamed(column_mapping).write.parquet(
        f"{tmp_path}/core/borrow"
    )
    settings = replace(
        DEFAULTS,
        source_columns={
            **DEFAULTS.source_columns,
            "*/core/*": {"account_borrows": "Owed"},
        },
        source_blockchains={"user_events/core/*": "base"},
    )
    assert collect_sorted_rows(
        read_sources(spark, str(tmp_path), "user_events", settings)
    ) == collect_sorted_rows(events_df)


def test_nothing_is_loaded_if_any_source_fails_validation(spark, world, tmp_path):
    write_source(tmp_path / "events", "user_events", world.event(at(1), "mint", 1))
    write_source(
        tmp_path / "accruals",
        "accruals",
        world.accrual(at(1), 1, 1),
        total_borrows=None,
    )
    source_paths = {
        "user_events": f"{tmp_path}/events",
        "accruals": f"{tmp_path}/accruals",
    }
    with pytest.raises(SchemaError):
        load_inputs(spark, source_paths, f"{tmp_path}/inputs", DEFAULTS)
    assert not (tmp_path / "inputs").exists()


def test_wallet_status_union_defaults_missing_blockchain_to_home_chain(
    spark, world, tmp_path
):
    rows = [
        world.status("prime_grant", evt_block_time=at(1), blockchain="base"),
        world.status("prime_grant", evt_block_time=at(2)),
        world.status("emode", start_day=day(3), pool_name=" Éther "),
        world.status("multisig"),
    ]
    for row, family in zip(rows, ("multichain", "legacy", "home", "multichain")):
        write_source(
            tmp_path / "sources", "wallet_status", row | {"source_family": family}
        )
    for _ in range(2):
        load_input(
            spark, f"{tmp_path}/sources", "wallet_status", str(tmp_path), DEFAULTS
        )
    expected_df = world.inputs(spark)["wallet_status"].fillna("bnb", "blockchain")
    assert collect_sorted_rows(
        Inputs.from_folder(spark, str(tmp_path))["wallet_status"]
    ) == collect_sorted_rows(expected_df)


def test_nightly_jobs_access_only_recent_minute_price_partitions(
    spark, world, tmp_path
):
    world.market()
    world.price(9, 1.0)
    world.event(at(9), "borrow", 10**6)
    world.minute_price(at(5), 2.0)
    output_dir = str(tmp_path)
    settings = DEFAULTS.on(day(9))
    load_minute_prices(world.inputs(spark), output_dir, DEFAULTS.on(day(8)))
    # Corrupt the old partition so that reading or replacing it fails the test.
    (old_file,) = tmp_path.glob(f"*/day={day(5)}/*.parquet")
    old_file.write_bytes(b"not parquet")
    for day_num in (6, 9, 9):
        world.minute_price(at(day_num), 3.0)
    table = load_minute_prices(world.inputs(spark), output_dir, settings)
    assert old_file.exists()
    assert collect_sorted_rows(table.read([day(6), day(9)]), "day") == [
        (day(6),),
        (day(9),),
    ]

    base_inputs = world.inputs(spark)
    inputs = Inputs(
        lambda name: table.read() if name == "prices_minute" else base_inputs[name]
    )
    ledger_df = Datasets(inputs, settings).build_ledger(settings.refresh_start)
    assert collect_sorted_rows(ledger_df, "amount_usd") == [(3.0,)]
    assert collect_sorted_rows(inputs.dated_on([day(9)])["prices_minute"], "price") == [
        (3.0,)
    ]


def test_settings_from_toml_override_only_specified_keys():
    settings = Settings.from_toml("""
        as_of = 2024-03-01
        price_proxies = { wCOIN = { name = "COIN" } }
        [[spike_rules]]
        blockchain = "base"
        symbol = "wCOIN"
        above = 50.0
        benchmark = { name = "0x01", blockchain = "bnb" }
        """)
    assert settings.refresh_start == date(2024, 2, 28)
    assert settings.price_proxies == {"wCOIN": PriceSeries("COIN")}
    assert settings.spike_rules == [
        SpikeRule("base", "wCOIN", 50.0, PriceSeries("0x01", "bnb"))
    ]
    assert settings.backfill_cutoff == DEFAULTS.backfill_cutoff
    with pytest.raises(ValueError, match="as_off"):
        Settings.from_toml("as_off = 2024-03-01")
