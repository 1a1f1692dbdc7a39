"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached: files survive executor loss, truncate the
lineage of iterative jobs, and give Spark accurate size statistics for broadcast decisions.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendlake.storage.files import Location


class ScratchDirectory:
    """A uniquely named temporary directory. This library deletes no other directories."""

    def __init__(self, parent: Location, label: str) -> None:
        self._location = parent / f"{label}-{uuid4().hex}"
        self.name = self._location.name
        self.path = self._location.path

    @classmethod
    def for_session(cls, spark: SparkSession, label: str) -> ScratchDirectory:
        """A folder under `spark.checkpoint.dir` that lasts until the application ends."""
        scratch = cls(Location(spark, _get_shared_dir(spark)), f"lendlake-{label}")
        file_system, path = scratch._location.hadoop()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return scratch

    def save(
        self, df: DataFrame, name: str = "rows", compression: str | None = None
    ) -> DataFrame:
        """Write the DataFrame to this directory as Parquet and read it back."""
        df.write.parquet(f"{self.path}/{name}", compression=compression)
        return self._location.spark.read.schema(df.schema).parquet(
            f"{self.path}/{name}"
        )

    def remove(self) -> None:
        """Delete the directory. DataFrames that read from it become unusable."""
        file_system, path = self._location.hadoop()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage so it can be reused without recomputation."""
    return ScratchDirectory.for_session(df.sparkSession, label).save(df)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return `output_dir` if given, otherwise the path of a new session scratch directory."""
    return output_dir or ScratchDirectory.for_session(spark, label).path


class IterationCheckpoints:
    """Checkpoints the state of an iterative job, retaining only the last two iterations."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._kept: list[ScratchDirectory] = []

    def save(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state and return it with its lineage truncated."""
        self._kept.append(
            ScratchDirectory.for_session(state_df.sparkSession, self._label)
        )
        checkpointed_df = self._kept[-1].save(state_df)
        if len(self._kept) > 2:
            self._kept.pop(0).remove()
        return checkpointed_df


def _get_shared_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
