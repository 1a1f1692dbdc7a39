import csv

import pytest
from pyspark.sql.functions import udf

from lendlake.jobs import queries
from lendlake.jobs.current_debts import CurrentDebts
from lendlake.jobs.export import EXPORT_SCHEMA, read_export, write_export
from lendlake.jobs.segment_versions import SegmentVersions
from lendlake.plans.positions import get_debt_events
from lendlake.storage.tables import Table
from tests.build import (
    ANN,
    BEN,
    MARKET_B,
    address,
    at,
    day,
    make_df,
    collect_sorted_rows,
)
from tests.faults import files_by_partition


def test_backfill_respects_scope_and_quarantines_malformed_logs(spark, world, tmp_path):
    world.market(deployment_date=day(2))
    world.market(MARKET_B, pool="CORE")
    for day_no in (1, 2, 2, 33, 34):
        world.raw_log(at(day_no), "mint", day_no, 0)
    world.raw_log(at(2), "mint", 7, 7, contract=MARKET_B, payload=None)
    world.raw_log(at(2), "redeem", 1, 10**38)
    world.raw_log(at(3), "redeem", 1, 1, payload=bytes(95))

    for _ in range(2):
        events_df = queries.raw_log_backfill(
            spark, world.datasets(spark), str(tmp_path)
        )
    assert collect_sorted_rows(events_df, "amount", "user") == [
        (2, ANN),
        (2, ANN),
        (33, ANN),
    ]
    quarantine_df = Table(spark, f"{tmp_path}/quarantined_logs").read()
    assert collect_sorted_rows(quarantine_df, "day", "status") == [
        (day(2), "oversize"),
        (day(3), "short"),
    ]


def test_older_event_does_not_overwrite_current_debt(spark, world, tmp_path):
    world.event(at(2), "repay", 1, account_borrows=0)
    world.event(at(1), "borrow", 2, account_borrows=5)
    world.event(at(1), "borrow", 2, account_borrows=None, user_address=BEN)
    events_df = get_debt_events(world.datasets(spark).user_events)
    debts = CurrentDebts(spark, str(tmp_path))
    for amount in (1, 2, 2):
        debts.merge(events_df.filter(f"amount = {amount}"))
    assert collect_sorted_rows(debts.read(), "user", "account_borrows") == [
        (ANN, 0),
        (BEN, None),
    ]


def test_monthly_load_scans_events_once(spark, world, tmp_path):
    for day_no in (1, 40, 80):
        world.event(at(day_no), "borrow", 1, account_borrows=day_no)
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda user: rows_scanned.add(1) or user)
    events_df = get_debt_events(world.datasets(spark).user_events).withColumn(
        "user", counting_udf("user")
    )
    debts = CurrentDebts(spark, str(tmp_path))
    debts.load_by_month(events_df)
    assert (
        collect_sorted_rows(debts.read(), "account_borrows"),
        rows_scanned.value,
    ) == ([(80,)], 3)


def test_segment_merge_extends_and_closes_versions_idempotently(spark, world, tmp_path):
    world.status("multisig")
    for start, end in ((1, 3), (4, 8)):
        period = {"start_day": day(start), "next_update_day": day(end)}
        world.status("stake", user_address=BEN, staked_amount=1.0, **period)
    history = world.datasets(spark).segment_history
    versions = SegmentVersions(spark, str(tmp_path))

    versions.merge(history, day(1), day(5))
    closed_partition_files = files_by_partition(versions.table)[str(day(3))]
    for first_day, last_day in ((6, 10), (6, 10), (4, 6)):
        versions.merge(history, day(first_day), day(last_day))
        assert collect_sorted_rows(
            versions.read(day(10)), "user", "valid_from", "valid_to"
        ) == [
            (ANN, day(1), None),
            (BEN, day(1), day(3)),
            (BEN, day(4), day(8)),
        ]
    assert files_by_partition(versions.table)[str(day(3))] == closed_partition_files


def test_export_is_rerunnable_preserves_text_and_is_sorted_across_files(
    spark, tmp_path
):
    texts = [None, "", " Éther ", 'a,"b"\nc', "\\N", "null", "back\\slash\\"]
    rows = [
        (
            chain,
            day(day_no),
            address(market),
            texts[market % 7],
            None,
            supply,
            *[0.1] * 4,
        )
        for chain in ("bnb", "Base")
        for day_no in range(1, 40)
        for market, supply in enumerate([None, 1e-300, -2.5, 1e21, 7.0, 7.0] * 20)
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in list(EXPORT_SCHEMA.items())[1:]
    )
    write_export(make_df(spark, schema, rows[:5]), f"{tmp_path}/export")
    write_export(make_df(spark, schema, rows), f"{tmp_path}/export")
    with pytest.raises(FileExistsError):
        write_export(make_df(spark, schema, rows), str(tmp_path))

    rows.sort(key=lambda r: (r[0], -r[1].toordinal(), r[5] is None, -(r[5] or 0), r[2]))
    expected = [(row_no, *row) for row_no, row in enumerate(rows, 1)]
    assert collect_sorted_rows(read_export(spark, f"{tmp_path}/export")) == expected
    csv_paths = sorted(tmp_path.glob("*/*.csv"))
    row_numbers = []
    for path in csv_paths:
        with path.open(newline="", encoding="utf-8") as csv_file:
            row_numbers += [int(row["row_no"]) for row in csv.DictReader(csv_file)]
    assert len(csv_paths) > 1
    assert row_numbers == list(range(1, len(rows) + 1))
