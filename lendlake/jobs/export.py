"""Export the market statistics as CSV files in reporting order."""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit, struct, unix_date

from lendlake.operators.ordered import ordered_scan
from lendlake.sources.schemas import schema_to_ddl
from lendlake.storage.files import Location

EXPORT_SCHEMA = {
    "row_no": "bigint",
    "blockchain": "string",
    "day": "date",
    "vtoken_address": "string",
    "vtoken": "string",
    "pool": "string",
    "usd_supply": "double",
    "usd_borrows": "double",
    "usd_liquidity": "double",
    "reserve_revenue": "double",
    "liquidation_revenue": "double",
}

# RFC 4180, with nulls written as empty fields and empty strings as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def add_report_row_numbers(market_stats: DataFrame) -> DataFrame:
    """Add a 1-based `row_no`, ordered by blockchain, day descending, then USD supply descending."""
    return ordered_scan(
        market_stats,
        keys=[],
        chunk=struct("blockchain", -unix_date("day")),
        order=[desc_nulls_last("usd_supply"), "vtoken_address"],
        running={"row_no": lit(1)},
    )


def write_export(market_stats: DataFrame, export_dir: str) -> None:
    """Write CSV files that are globally sorted by `row_no` when read in file name order.

    Overwrites any previous or partial export. Raises `FileExistsError` if the directory contains
    anything else.
    """
    for child in Location(market_stats.sparkSession, export_dir).children():
        if not fnmatch(child.name, "part-*.csv"):
            raise FileExistsError(f"{child.path} is no part of an export")
    sorted_stats = (
        add_report_row_numbers(market_stats).select(*EXPORT_SCHEMA).orderBy("row_no")
    )
    sorted_stats.write.options(**_CSV_OPTIONS).csv(export_dir, mode="overwrite")


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of `write_export`, preserving every value exactly."""
    # Override nullValue, or Spark would also read quoted empty strings as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    return reader.schema(schema_to_ddl(EXPORT_SCHEMA)).csv(export_dir)
