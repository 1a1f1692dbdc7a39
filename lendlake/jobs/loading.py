"""Ingest source data into the input tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from lendlake.functions.times import DAY
from lendlake.operators.rows import union_by_name
from lendlake.settings import Settings
from lendlake.sources.inputs import Inputs
from lendlake.sources.schemas import DATE_COLUMN_BY_TABLE, DAY_PARTITION, SCHEMAS
from lendlake.sources.stacking import SOURCE_PARTITION_COLUMNS, read_sources
from lendlake.storage.tables import Table

# Expressions that map each input to the columns used for control totals.
_CONTROL_TOTAL_EXPRS = {
    "user_events": (
        "event_name",
        "date(evt_block_time) AS day",
        "user_address AS sender",
        "receiver",
        "double(amount) AS amount",
        "double(shares) AS shares",
        "double(account_borrows) AS debt",
    ),
    "accruals": (
        "'accrual' AS event_name",
        "date(evt_block_time) AS day",
        "double(interest_accumulated) AS amount",
        "double(total_borrows) AS debt",
    ),
    "token_transfers": (
        "'transfer' AS event_name",
        "date(block_time) AS day",
        "from_address AS sender",
        "to_address AS receiver",
        "double(amount) AS amount",
    ),
}


def load_input(
    spark: SparkSession, source_dir: str, name: str, inputs_dir: str, settings: Settings
) -> Table:
    """Load all sources of one input into a table in `inputs_dir`, overwriting any previous load."""
    return load_inputs(spark, {name: source_dir}, inputs_dir, settings)[name]


def load_inputs(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    inputs_dir: str,
    settings: Settings,
) -> dict[str, Table]:
    """Load several inputs from their directories, validating every source before any write."""
    source_dfs = {
        name: read_sources(spark, path, name, settings)
        for name, path in source_dirs.items()
    }
    tables = {}
    for name, df in source_dfs.items():
        partition_by = DATE_COLUMN_BY_TABLE.get(name, SOURCE_PARTITION_COLUMNS[name][0])
        if SCHEMAS[name][partition_by] == "timestamp_ntz":
            df = df.withColumn(DAY_PARTITION, to_date(partition_by))
            partition_by = DAY_PARTITION
        tables[name] = Table(spark, f"{inputs_dir}/{name}.parquet", partition_by)
        tables[name].overwrite(df)
    return tables


def get_price_window_start(settings: Settings) -> date:
    """Return the first day of prices that a nightly load replaces: the day before `refresh_start`."""
    return settings.refresh_start - DAY


def load_minute_prices(feed: Inputs, inputs_dir: str, settings: Settings) -> Table:
    """Store deduplicated minute prices, partitioned by day so that jobs can prune partitions.

    The first load writes the whole feed. Later loads overwrite the partitions from
    `get_price_window_start` onward.
    """
    ticks = feed["prices_minute"]
    table = Table(
        ticks.sparkSession, f"{inputs_dir}/prices_minute.parquet", DAY_PARTITION
    )
    if table.exists():
        recent_ticks = feed.dated_from(get_price_window_start(settings))[
            "prices_minute"
        ]
        table.replace_partitions(_deduplicate_and_add_day_partition(recent_ticks))
    else:
        table.overwrite(_deduplicate_and_add_day_partition(ticks))
    return table


def compute_control_totals(inputs: Inputs) -> DataFrame:
    """Compute control totals for reconciling a load with upstream.

    Returns row counts, distinct party counts and raw sums per event, contract and day.
    """
    events = union_by_name(
        inputs[name].selectExpr("blockchain", "contract_address", *exprs)
        for name, exprs in _CONTROL_TOTAL_EXPRS.items()
    )
    return events.groupBy("event_name", "blockchain", "contract_address", "day").agg(
        count("*").alias("row_count"),
        *[count_distinct(party).alias(f"{party}s") for party in ("sender", "receiver")],
        *[F.sum(name).alias(f"{name}_total") for name in ("amount", "shares", "debt")],
    )


def _deduplicate_and_add_day_partition(ticks: DataFrame) -> DataFrame:
    return ticks.distinct().withColumn(DAY_PARTITION, to_date("price_time"))
