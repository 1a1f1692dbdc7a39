"""A partitioned Parquet table with partition-level writes."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendlake.storage.files import Location
from lendlake.storage.scratch import ScratchDirectory

Partition = date | int | None

ROWS_PER_FILE = 1_000_000
# Addresses and hashes are hex strings, which zstd compresses by half and Snappy does not compress.
COMPRESSION = "zstd"
# If a DataFrame has this column, one file is written per partition and file number.
FILE_NUMBER = "_file_number"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A single-writer Parquet table, partitioned by day or bucket number.

    Any interrupted write can be retried. A table exists once its `_schema.json` does, which a
    full build writes last. Changes derived from the table's own data are staged in `_pending`
    first, because partition overwrites are not atomic and could otherwise lose the only copy of
    that data. The next writer commits any staged changes left by an interrupted writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "day",
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.partition_by = partition_by
        self.rows_per_file = rows_per_file
        self._schema_file = self.location / "_schema.json"
        self._pending = self.location / "_pending"
        self._last_change = self.location / "_last_change"

    def exists(self) -> bool:
        """Return whether a build of the table has completed."""
        return self._schema_file.exists()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others."""
        schema = self._schema()
        paths = [self.location.path]
        if partitions is not None:
            dir_names = {self.folder_of(partition).name for partition in partitions}
            paths = [
                child.path
                for child in self.location.children()
                if child.name in dir_names
            ]
        if not paths:
            return self._no_rows(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(*schema.names)

    def folder_of(self, partition: Partition) -> Location:
        """Return the directory of a partition."""
        value = _NULL_PARTITION if partition is None else partition
        return self.location / f"{self.partition_by}={value}"

    def days(self) -> list[date]:
        """List the dates that have a partition directory. The table must be partitioned by day."""
        values = [child.name.partition("=")[2] for child in self.location.children()]
        return [
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`, bounded by the day or bucket count."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def overwrite(self, df: DataFrame, pre_partitioned: bool = False) -> None:
        """Overwrite the entire table with `df`.

        Set `pre_partitioned` to skip the shuffle if each partition's rows are already in few tasks.
        """
        self._refuse_foreign_folder()
        self._write(df, "overwrite", "static", pre_partitioned)
        self._schema_file.create_text(df.schema.json())

    def prepare(self, schema: StructType) -> None:
        """Create the table or validate its schema, then recover any interrupted rewrite."""
        if not self.exists():
            self._refuse_foreign_folder()
            self._schema_file.create_text(schema.json())
        elif self._schema().simpleString() != schema.simpleString():
            raise ValueError(
                f"the columns of {self.location.path} have changed; build it in full"
            )
        self.recover()

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table as new files."""
        self.prepare(df.schema)
        self._write(df, "append", "static")

    def replace_partitions(self, df: DataFrame, pre_partitioned: bool = False) -> None:
        """Overwrite the partitions present in `df`, which must be derived from other tables."""
        self.prepare(df.schema)
        self._write(df, "overwrite", "dynamic", pre_partitioned)

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions."""
        self._clear_folders(
            [self.folder_of(partition).name for partition in partitions]
        )

    def rewrite(
        self,
        df: DataFrame,
        replacing: Collection[Partition] = (),
        change: str | None = None,
    ) -> None:
        """Overwrite partitions with data derived from this table. Call `prepare` first.

        Partitions in `replacing` that receive no rows are truncated. The write is skipped if
        `change` matches the last committed change ID, so replaying a batch that increments stored
        totals is idempotent.
        """
        if self.has_applied(change):
            return
        staging = ScratchDirectory(self._pending, "rewrite")
        staged_df = staging.save(df)
        empty_partitions = (
            set(replacing) - set(self.partitions_of(staged_df)) if replacing else ()
        )
        manifest = {
            "staging": staging.name,
            "change": change,
            "schema": staged_df.schema.jsonValue(),
            "clear": [self.folder_of(partition).name for partition in empty_partitions],
        }
        (self._pending / f"{staging.name}.json").create_text(json.dumps(manifest))
        self.recover()
        staging.remove()

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: str | None = None,
    ) -> None:
        """Rewrite the partitions present in `df` with the result of `merge_fn(existing_df, df)`."""
        self.prepare(df.schema)
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            self.rewrite(merge_fn(self.read(affected_partitions), df), change=change)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing any existing rows with the same keys."""
        self.merge(
            df, lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new)
        )

    def has_applied(self, change: str | None) -> bool:
        """Return whether `change` is the last change ID committed to the table."""
        if change is None or not self._last_change.exists():
            return False
        return self._last_change.read_text() == change

    def recover(self) -> None:
        """Commit the staged rewrite, if there is one. This operation is idempotent."""
        for manifest_file in self._pending.children():
            if manifest_file.name.endswith(".json"):
                manifest = json.loads(manifest_file.read_text())
                reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
                staged_df = reader.parquet(
                    (self._pending / manifest["staging"] / "rows").path
                )
                self._write(staged_df, "overwrite", "dynamic")
                self._clear_folders(manifest["clear"])
                if manifest.get("change"):
                    self._last_change.write_text(manifest["change"])
                manifest_file.move_to(
                    self._pending / manifest["staging"] / "published.json"
                )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        pre_partitioned: bool = False,
    ) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        if FILE_NUMBER in df.columns:
            df = df.repartition(self.partition_by, FILE_NUMBER).drop(FILE_NUMBER)
        elif not pre_partitioned:
            df = df.hint("rebalance", self.partition_by)
        # Hadoop commits all completed task files in an attempt's working directory, including those
        # left by a killed write. A unique attempt ID keeps this write from committing stale files.
        attempt_id = secrets.randbits(31)
        (
            df.write.mode(mode)
            .option("mapreduce.job.application.attempt.id", attempt_id)
            .option("partitionOverwriteMode", overwrite_mode)
            .option("maxRecordsPerFile", self.rows_per_file)
            .partitionBy(self.partition_by)
            .parquet(self.location.path, compression=COMPRESSION)
        )

    def _clear_folders(self, dir_names: Sequence[str]) -> None:
        for name in dir_names:
            empty_df = self._no_rows(self._schema()).drop(self.partition_by)
            empty_df.write.mode("overwrite").parquet((self.location / name).path)

    def _refuse_foreign_folder(self) -> None:
        """Reject a directory with unrelated contents, so a mistyped path cannot cause data loss."""
        for child in self.location.children():
            if not child.name.startswith(f"{self.partition_by}="):
                raise FileExistsError(f"{child.path} is no partition of this table")

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table has been built in {self.location.path}")
        return StructType.fromJson(json.loads(self._schema_file.read_text()))

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_columns)
