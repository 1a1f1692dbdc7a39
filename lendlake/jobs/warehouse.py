"""Build and refresh the four day-partitioned warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lendlake.functions.times import DAY
from lendlake.jobs.repair import repair
from lendlake.operators.rows import union_by_name
from lendlake.plans.datasets import Datasets
from lendlake.plans.ledger import EXACT_COLUMNS
from lendlake.settings import Settings
from lendlake.sources.inputs import Inputs
from lendlake.storage.compaction import compact, find_fragmented_partitions
from lendlake.storage.scratch import ScratchDirectory
from lendlake.storage.tables import COMPRESSION, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's build function, raw inputs and upstream tables.

    `arranged` means a full build already clusters each day's rows into a few tasks. `expanded`
    means it is derived from far fewer stored rows, so it is cheaper to recompute than to persist.
    """

    build: Callable[[Datasets, date | None], DataFrame]
    inputs: tuple[str, ...]
    upstream: tuple[str, ...]
    usd_column: str
    day_column: str = "day"
    unpublished: tuple[str, ...] = ()
    arranged: bool = False
    expanded: bool = False


# In dependency order: every table comes after its upstream tables.
TABLES: Mapping[str, TableSpec] = {
    "daily_market_info": TableSpec(
        build=Datasets.build_market_info,
        inputs=("markets", "parameter_events", "prices_day", "rate_calls"),
        upstream=(),
        usd_column="price",
    ),
    "all_user_transactions": TableSpec(
        build=Datasets.build_ledger,
        inputs=(
            "markets",
            "user_events",
            "raw_logs",
            "token_transfers",
            "prices_minute",
            "wallet_status",
        ),
        upstream=("daily_market_info",),
        usd_column="amount_usd",
        day_column="evt_block_date",
        unpublished=tuple(EXACT_COLUMNS),
        arranged=True,
    ),
    "daily_market_stats": TableSpec(
        build=Datasets.build_market_stats,
        inputs=("markets", "user_events", "raw_logs", "accruals", "liquidations"),
        upstream=("daily_market_info",),
        usd_column="usd_supply",
    ),
    "daily_user_stats": TableSpec(
        build=partial(Datasets.build_user_stats, by_day=True),
        inputs=("user_events", "borrower_fees", "wallet_status"),
        upstream=("daily_market_info", "all_user_transactions"),
        usd_column="supply_balance_usd",
        arranged=True,
        expanded=True,
    ),
}


class TableOutcome(StrEnum):
    """The status of a table after a run."""

    BUILT = "built"
    REFRESHED = "refreshed"
    FAILED = "failed"
    SKIPPED = "skipped"


class RunFailed(RuntimeError):
    """Raised when at least one table could not be written. `outcomes` holds each table's status."""

    def __init__(self, outcomes: Mapping[str, TableOutcome]) -> None:
        super().__init__(
            ", ".join(f"{name} {outcome}" for name, outcome in outcomes.items())
        )
        self.outcomes = dict(outcomes)


class Warehouse:
    """The four warehouse tables, each stored under `target` in a directory named after it."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.tables = {
            name: Table(spark, f"{target}/{name}", spec.day_column)
            for name, spec in TABLES.items()
        }

    def run(
        self,
        inputs: Inputs,
        settings: Settings,
        select: Collection[str] | None = None,
        full_refresh: bool = False,
        on_stored: Callable[[str], None] | None = None,
    ) -> dict[str, TableOutcome]:
        """Build or refresh the selected tables (all by default) up to `settings.as_of`.

        A table is built in full if it is missing or `full_refresh` is set. Otherwise only its
        partitions from `settings.refresh_start` onward are overwritten. No table depends on its own
        previous output, so an interrupted run can be completed by rerunning it.

        The selection and input schemas are validated before any write. If a table fails, tables
        that read it are skipped, the rest are still written, and `RunFailed` is raised.
        `on_stored` is called with each table's name as soon as that table is readable.
        """
        selected = self._checked_selection(select, inputs)
        outcomes: dict[str, TableOutcome] = {}
        errors: dict[str, Exception] = {}
        for name in selected:
            if errors.keys() & TABLES[name].upstream:
                outcomes[name] = TableOutcome.SKIPPED
                continue
            try:
                outcomes[name] = self._write(name, inputs, settings, full_refresh)
            except Exception as error:
                log.exception("%s failed", name)
                outcomes[name], errors[name] = TableOutcome.FAILED, error
                continue
            log.info("%s %s as of %s", name, outcomes[name], settings.as_of)
            if on_stored:
                on_stored(name)
        if errors:
            raise RunFailed(outcomes) from next(iter(errors.values()))
        return outcomes

    def repair(
        self, inputs: Inputs, settings: Settings, select: Collection[str] | None = None
    ) -> DataFrame:
        """Reconcile existing tables with a full refresh, rewriting only partitions that differ.

        This backfills data that arrived too late for the nightly runs. Upstream tables are
        repaired before their dependents. Return the rewritten days for each table, with row counts
        and USD totals before and after.
        """
        report_dfs = []
        for name in self._checked_selection(select, inputs):
            spec, table = TABLES[name], self.tables[name]
            with ScratchDirectory.for_session(table.spark, "current") as scratch:
                df = self._build(name, inputs, settings)
                current_df = (
                    df if spec.expanded else scratch.save(df, compression=COMPRESSION)
                )
                stale_df = repair(table, current_df, spec.usd_column, spec.arranged)
            days_df = stale_df.withColumnRenamed(spec.day_column, "day")
            report_dfs.append(days_df.select(lit(name).alias("table_name"), "*"))
        return union_by_name(report_dfs)

    def read(self, name: str) -> DataFrame:
        """Read the published columns of a stored table."""
        return self.tables[name].read().drop(*TABLES[name].unpublished)

    def create_views(self) -> None:
        """Register each existing table as a temporary view of the same name."""
        for name, table in self.tables.items():
            if table.exists():
                self.read(name).createOrReplaceTempView(name)

    def datasets(self, inputs: Inputs, settings: Settings) -> Datasets:
        """Return datasets for reporting, backed by all existing warehouse tables."""
        stored_dfs = {
            name: table.read() for name, table in self.tables.items() if table.exists()
        }
        return Datasets(inputs, settings, stored_dfs)

    def summary(self) -> DataFrame:
        """Return the row count and USD total per table and day, for comparing runs."""
        measures_df = union_by_name(
            self.read(name).select(
                lit(name).alias("table_name"),
                col(spec.day_column).alias("day"),
                col(spec.usd_column).alias("usd"),
            )
            for name, spec in TABLES.items()
        )
        return measures_df.groupBy("table_name", "day").agg(
            count("*").alias("row_count"), F.sum("usd").alias("usd_total")
        )

    def _checked_selection(
        self, select: Collection[str] | None, inputs: Inputs
    ) -> list[str]:
        selected = set(TABLES if select is None else select)
        if unknown := selected - TABLES.keys():
            raise ValueError(
                f"unknown tables {sorted(unknown)}; choose from {list(TABLES)}"
            )
        for name in selected:
            for upstream in set(TABLES[name].upstream) - selected:
                if not self.tables[upstream].exists():
                    raise ValueError(
                        f"{name} needs {upstream}, which is not built or selected"
                    )
            inputs.validate(TABLES[name].inputs)
        return [name for name in TABLES if name in selected]

    def _build(
        self, name: str, inputs: Inputs, settings: Settings, since: date | None = None
    ) -> DataFrame:
        stored_dfs = {
            upstream: self.tables[upstream].read() for upstream in TABLES[name].upstream
        }
        return TABLES[name].build(Datasets(inputs, settings, stored_dfs), since)

    def _write(
        self, name: str, inputs: Inputs, settings: Settings, full_refresh: bool
    ) -> TableOutcome:
        table = self.tables[name]
        if full_refresh or not table.exists():
            table.overwrite(self._build(name, inputs, settings), TABLES[name].arranged)
            return TableOutcome.BUILT
        table.replace_partitions(
            self._build(name, inputs, settings, settings.refresh_start)
        )
        refresh_days = [
            settings.as_of - i * DAY for i in range(settings.lookback_days + 1)
        ]
        compact(table, find_fragmented_partitions(table, refresh_days))
        return TableOutcome.REFRESHED
