"""Compact a table's small files without changing its data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from lendlake.storage.scratch import ScratchDirectory
from lendlake.storage.tables import FILE_NUMBER, Partition, Table

TARGET_FILE_BYTES = 128 << 20


def list_data_files(
    table: Table, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return the partition, `file` and `row_count` of each non-empty data file."""
    return (
        table.read(partitions)
        .groupBy(table.partition_by, col("_metadata.file_path").alias("file"))
        .agg(count("*").alias("row_count"))
    )


def find_fragmented_partitions(
    table: Table, partitions: Collection[Partition]
) -> list[Partition]:
    """Find partitions where two files together fit the target size, using only file listings."""

    def can_merge(sizes: list[int]) -> bool:
        return len(sizes) > 1 and sum(sorted(sizes)[:2]) <= TARGET_FILE_BYTES

    return [
        partition
        for partition in partitions
        if can_merge(table.folder_of(partition).file_sizes())
    ]


def compact(
    table: Table, partitions: Collection[Partition] | None = None
) -> list[Partition]:
    """Compact partitions into the fewest files `rows_per_file` allows; return those rewritten.

    Each row is numbered as its file's offset plus its index within the file. This assigns rows to
    full output files without a sort and lets multiple tasks write a large partition in parallel.
    """
    table.recover()
    if partitions is not None and not partitions:
        return []
    with ScratchDirectory.for_session(table.spark, "file-offsets") as scratch:
        offsets = scratch.save(_compute_compaction_offsets(table, partitions))
        partitions_to_compact = table.partitions_of(offsets)
        if partitions_to_compact:
            table.rewrite(
                _with_file_numbers(table, table.read(partitions_to_compact), offsets)
            )
    return partitions_to_compact


def _with_file_numbers(table: Table, df: DataFrame, offsets: DataFrame) -> DataFrame:
    with_metadata = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    file_number = floor((col("_offset") + col("_row")) / table.rows_per_file)
    with_offsets = with_metadata.join(offsets.drop(table.partition_by), "_file", "left")
    return with_offsets.select(*df.columns, file_number.alias(FILE_NUMBER))


def _compute_compaction_offsets(
    table: Table, partitions: Collection[Partition] | None
) -> DataFrame:
    """Return the starting row offset of each file in partitions with too many or oversized files."""
    partition_window = Window.partitionBy(table.partition_by)
    min_file_count = ceil(
        F.sum("row_count").over(partition_window) / table.rows_per_file
    )
    has_too_many_files = count("*").over(partition_window) > min_file_count
    has_oversized_file = F.max("row_count").over(partition_window) > table.rows_per_file
    row_offset = F.sum("row_count").over(partition_window.orderBy("file")) - col(
        "row_count"
    )
    return (
        list_data_files(table, partitions)
        .withColumns(
            {"untidy": has_too_many_files | has_oversized_file, "_offset": row_offset}
        )
        .filter("untidy")
        .select(table.partition_by, col("file").alias("_file"), "_offset")
    )
