"""Query entry points for the batch jobs. Each writes under `target` and reads the result back.

Without a target, output goes to a temporary directory that lasts as long as the Spark application,
and warehouse tables already stored in the source are read instead of rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.times import DAY
from lendlake.jobs import export
from lendlake.jobs.backfill import store_backfill
from lendlake.jobs.current_debts import CurrentDebts
from lendlake.jobs.segment_versions import SegmentVersions
from lendlake.jobs.warehouse import TABLES, Warehouse
from lendlake.plans.datasets import Datasets, Source
from lendlake.plans.positions import get_debt_events
from lendlake.storage.scratch import materialize, resolve_output_dir
from lendlake.storage.tables import Table


def daily_market_info(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the table of each market's price and settings for every day that has a price."""
    return _build(spark, source, target, "daily_market_info")


def daily_market_stats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the table of supply, debt, liquidity and revenue per market and day."""
    return _build(spark, source, target, "daily_market_stats")


def all_user_transactions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the priced ledger of all supplies, redeems, borrows, repays and share transfers."""
    return _build(spark, source, target, "all_user_transactions")


def daily_user_stats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the table of balances, activity, fees and segments per open position and day."""
    return _build(spark, source, target, "daily_user_stats")


def full_refresh_run(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild all four warehouse tables and return a summary per table and day."""
    datasets = Datasets.open(spark, source)
    warehouse = Warehouse(spark, resolve_output_dir(spark, target, "warehouse"))
    warehouse.run(datasets.inputs, datasets.settings, full_refresh=True)
    return warehouse.summary()


def raw_log_backfill(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Backfill early mints and redeems from raw logs, and quarantine malformed logs."""
    output_dir = resolve_output_dir(spark, target, "backfill")
    events = Table(spark, f"{output_dir}/backfilled_events")
    quarantine = Table(spark, f"{output_dir}/quarantined_logs")
    store_backfill(Datasets.open(spark, source).backfill_logs, events, quarantine)
    return events.read().drop("day")


def current_debt_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert all borrows and repays into the current debts table in monthly batches."""
    datasets = Datasets.open(spark, source)
    output_dir = resolve_output_dir(spark, target, "debts")
    debts = CurrentDebts(spark, f"{output_dir}/current_debts")
    debts.load_by_month(get_debt_events(datasets.user_events))
    return debts.read()


def wallet_segment_versions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Backfill any missing earlier days, then merge the current month into the segment history."""
    datasets = Datasets.open(spark, source)
    first_day = datasets.settings.first_day
    as_of = datasets.settings.as_of
    month_start = max(first_day, datasets.settings.refresh_start.replace(day=1))
    output_dir = resolve_output_dir(spark, target, "segments")
    versions = SegmentVersions(spark, f"{output_dir}/wallet_segment_versions")
    history = materialize(datasets.segment_history, "segment-history")
    if (resume_day := versions.end() or first_day) < month_start:
        versions.merge(history, resume_day, month_start - DAY)
    versions.merge(history, month_start, as_of)
    return versions.read(as_of)


def market_stats_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the market statistics as CSV files in reporting order, one directory per as-of day."""
    datasets = Datasets.open(spark, source)
    export_dir = f"{resolve_output_dir(spark, target, 'export')}/market_stats_{datasets.settings.as_of}"
    export.write_export(materialize(datasets.market_stats, "market-stats"), export_dir)
    return export.read_export(spark, export_dir)


def _build(
    spark: SparkSession, source: Source, target: str | None, name: str
) -> DataFrame:
    datasets = Datasets.open(spark, source)
    if name in datasets.stored and not target:
        return datasets.stored[name].drop(*TABLES[name].unpublished)
    warehouse = Warehouse(spark, resolve_output_dir(spark, target, "warehouse"))
    warehouse.run(
        datasets.inputs,
        datasets.settings,
        [*TABLES[name].upstream, name],
        full_refresh=True,
    )
    return warehouse.read(name)
