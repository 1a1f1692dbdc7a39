import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, xxhash64

from lendlake.jobs.repair import repair
from lendlake.storage.compaction import (
    compact,
    list_data_files,
    find_fragmented_partitions,
)
from lendlake.storage.scratch import IterationCheckpoints, materialize
from lendlake.storage.tables import Table
from tests.build import day, make_df, collect_sorted_rows
from tests.faults import SimulatedCrash, files_by_partition, inject_crash_once


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", rows_per_file=10)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, "day date, value int", [(n and day(n), v) for n, v in pairs]
    )


def add_values(stored, added):
    return (
        stored.union(added)
        .groupBy("day")
        .agg(F.sum("value").cast("int").alias("value"))
    )


def test_overwrite_removes_all_existing_data(table, rows):
    table.overwrite(rows((1, 1), (2, 2)))
    table.overwrite(rows((None, 3)))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read([None]))
        == [(None, 3)]
    )
    table.overwrite(rows())
    assert table.read().dtypes == table.read([day(1)]).dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_replace_partitions_leaves_other_partitions_unchanged(table, rows):
    table.overwrite(rows((1, 1), (2, 2), (2, 2)))
    files_before = files_by_partition(table)
    table.replace_partitions(rows((2, 5), (3, 6)))
    table.replace_partitions(rows())
    assert collect_sorted_rows(table.read()) == [(day(1), 1), (day(2), 5), (day(3), 6)]
    assert files_by_partition(table)[str(day(1))] == files_before[str(day(1))]


def test_append_ignores_orphaned_task_files_from_killed_write(table, rows):
    table.overwrite(rows((1, 1)))
    orphaned_task_dir = f"{table.location.path}/_temporary/0/task_0_0_m_0"
    rows((2, 2)).write.partitionBy("day").parquet(orphaned_task_dir)
    table.append(rows((2, 2)))
    assert collect_sorted_rows(table.read()) == [(day(1), 1), (day(2), 2)]


def test_table_rejects_unmanaged_directories_and_schema_mismatches(
    spark, table, rows, tmp_path
):
    table.overwrite(rows((1, 1)))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows((1, 1)).withColumn("more", lit(1)))
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).overwrite(rows((1, 2)))
    assert collect_sorted_rows(table.read()) == [(day(1), 1)]


@pytest.mark.parametrize("step", ["_write", "_clear_folders"])
def test_merge_with_same_batch_id_is_idempotent_after_crash(
    table, rows, monkeypatch, step
):
    table.overwrite(rows((1, 1), (2, 2)))
    inject_crash_once(monkeypatch, Table, step)
    with pytest.raises(SimulatedCrash):
        table.merge(rows((1, 10), (3, 30)), add_values, "batch-7")
    for _ in range(2):
        table.merge(rows((1, 10), (3, 30)), add_values, "batch-7")
    assert collect_sorted_rows(table.read()) == [
        (day(1), 11),
        (day(2), 2),
        (day(3), 30),
    ]


def test_compaction_minimizes_file_count_and_skips_unfragmented_partitions(
    spark, table, rows
):
    Table(spark, table.location.path).overwrite(rows(*[(1, 0)] * 11, (2, 0)))
    for batch_num in range(4):
        table.append(rows(*[(3, batch_num)] * 7))
    expected = collect_sorted_rows(table.read())
    files_before = files_by_partition(table)
    assert find_fragmented_partitions(table, [day(2), day(3), day(4)]) == [day(3)]

    assert sorted(compact(table)) == [day(1), day(3)]
    assert collect_sorted_rows(table.read()) == expected
    row_counts = [
        count
        for _, count in collect_sorted_rows(list_data_files(table), "day", "row_count")
    ]
    assert row_counts == [1, 10, 1, 8, 10, 10]
    assert files_by_partition(table)[str(day(2))] == files_before[str(day(2))]
    assert compact(table) == []


def test_compaction_recovers_partition_lost_during_replacement(
    table, rows, monkeypatch
):
    for _ in range(2):
        table.append(rows((1, 1), (2, 2)))
    expected = collect_sorted_rows(table.read())
    inject_crash_once(monkeypatch, Table, "_write")
    with pytest.raises(SimulatedCrash):
        compact(table)
    table.clear([day(1)])

    compact(table)
    assert collect_sorted_rows(table.read()) == expected
    assert list_data_files(table).count() == 2


def test_repair_rewrites_only_changed_partitions(table, rows):
    table.overwrite(rows((1, 1), (2, 1), (3, 1), (3, 1), (3, 2), (4, 1), (None, 1)))
    current_df = rows(
        (1, 1), (2, 1), (2, 1), (3, 1), (3, 2), (3, 2), (5, None), (None, 2)
    )
    files_before = files_by_partition(table)
    assert collect_sorted_rows(repair(table, current_df)) == [
        (None, 1, 1),
        (day(2), 1, 2),
        (day(3), 3, 3),
        (day(4), 1, 0),
        (day(5), 0, 1),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(current_df)
    assert files_by_partition(table)[str(day(1))] == files_before[str(day(1))]
    assert repair(table, current_df).isEmpty()


def test_repair_ignores_floating_point_rounding_differences(spark, table):
    def make_amounts_df(*values):
        records = [(day(n // 2), value) for n, value in enumerate(values)]
        return make_df(spark, "day date, usd double", records)

    table.overwrite(make_amounts_df(0.3, 5.0, 1.0, 2.0, None, 1.0, math.nan, math.inf))
    current_df = make_amounts_df(
        5.0, 0.1 + 0.2, 1.0, 2.000001, 0.0, 1.0, math.nan, math.inf
    )
    assert collect_sorted_rows(repair(table, current_df, "usd")) == [
        (day(1), 2, 2, 3.0, 3.000001),
        (day(2), 2, 2, 1.0, 1.0),
    ]


def test_compaction_merges_multi_megabyte_files(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    for _ in range(2):
        table.append(
            spark.range(300_000).select(lit(day(1)).alias("day"), xxhash64("id"))
        )
    assert min(table.folder_of(day(1)).file_sizes()) > 2 << 20
    assert compact(table, find_fragmented_partitions(table, table.days())) == [day(1)]
    assert not list(tmp_path.glob("table/_pending/*"))


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert (
        f"{checkpoint_dir}/lendlake-"
        in materialize(rows((1, 1)), "test").inputFiles()[0]
    )


def test_only_last_two_iteration_checkpoints_are_retained(rows):
    checkpoints = IterationCheckpoints("test")
    first_df, second_df, third_df = (
        checkpoints.save(rows((1, value))) for value in range(3)
    )
    assert collect_sorted_rows(second_df.union(third_df), "value") == [(1,), (2,)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        first_df.collect()


def test_hex_hashes_compress_to_just_over_half_their_length(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    row_count = 20_000
    tx_hash = sha2(col("id").cast("string"), 256).alias("tx_hash")
    table.replace_partitions(
        spark.range(row_count).select(lit(day(1)).alias("day"), tx_hash)
    )
    assert sum(table.folder_of(day(1)).file_sizes()) < 40 * row_count
