"""Schema-validated access to the raw input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from copy import copy
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from lendlake.functions.times import timestamp_ntz_lit
from lendlake.sources.schemas import (
    DATE_COLUMN_BY_TABLE,
    DAY_PARTITION,
    SCHEMAS,
    check_schema,
    schema_to_ddl,
)
from lendlake.storage.files import Location
from lendlake.storage.tables import Table


class Inputs:
    """Raw tables accessed by name, e.g. `inputs["user_events"]`. Each is opened and validated once.

    The filter methods return views that share the opened tables.
    """

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        self._load = load
        self._opened: dict[str, DataFrame] = {}
        self._ingested_before: datetime | None = None
        self._date_tests: list[Callable[[Column], Column]] = []

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Read inputs from `<folder>/<table>.parquet`, which can be a file or a directory."""

        def load(name: str) -> DataFrame:
            # Reading through `Table` preserves the schema even if the table is empty.
            table = Table(spark, f"{folder}/{name}.parquet")
            return (
                table.read()
                if table.exists()
                else spark.read.parquet(table.location.path)
            )

        return cls(load)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Inputs:
        """Read inputs from the tables or views of a catalog database."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_landing(
        cls, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> Inputs:
        """Stream inputs from the Parquet files that land in `<folder>/<table>`."""

        def load(name: str) -> DataFrame:
            path = f"{folder}/{name}"
            if Location(spark, path).children():
                check_schema(spark.read.parquet(path), SCHEMAS[name], path)
            options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
            return (
                spark.readStream.schema(schema_to_ddl(SCHEMAS[name]))
                .options(**options)
                .parquet(path)
            )

        return cls(load)

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name)
        if "ingested_at" in SCHEMAS[name] and self._ingested_before:
            df = df.filter(
                col("ingested_at") < timestamp_ntz_lit(self._ingested_before)
            )
        if name in DATE_COLUMN_BY_TABLE:
            date_col = (
                DAY_PARTITION
                if DAY_PARTITION in df.columns
                else DATE_COLUMN_BY_TABLE[name]
            )
            for predicate in self._date_tests:
                df = df.filter(predicate(col(date_col)))
        return df.selectExpr(*SCHEMAS[name])

    def validate(self, names: Iterable[str]) -> None:
        """Open and validate the tables eagerly to fail fast on invalid input."""
        for name in names:
            self._open(name)

    def reopened(self) -> Inputs:
        """Return a copy that reopens each table to pick up newly added files."""
        refreshed = copy(self)
        refreshed._opened = {}
        return refreshed

    def ingested_before(self, cutoff: datetime) -> Inputs:
        """Filter to rows ingested before `cutoff`. Tables without `ingested_at` are unaffected."""
        view = copy(self)
        view._ingested_before = min(cutoff, self._ingested_before or cutoff)
        return view

    def dated_before(self, day: date) -> Inputs:
        """Filter to events and prices before `day`. The registry and status tables are unaffected."""
        return self._dated(lambda date_col: date_col < lit(day))

    def dated_from(self, day: date) -> Inputs:
        """Filter to events and prices on or after `day`."""
        return self._dated(lambda date_col: date_col >= lit(day))

    def dated_on(self, days: Iterable[date]) -> Inputs:
        """Filter to events and prices on the given days."""
        selected_days = list(days)
        return self._dated(lambda date_col: to_date(date_col).isin(selected_days))

    def _dated(self, predicate: Callable[[Column], Column]) -> Inputs:
        view = copy(self)
        view._date_tests = [*self._date_tests, predicate]
        return view

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._load(name)
            check_schema(df, SCHEMAS[name], name)
            self._opened[name] = df
        return self._opened[name]
