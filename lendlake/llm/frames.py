"""Shared Spark helpers for document keys, vector aggregation and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform, xxhash64
from pyspark.sql.types import StructType

from lendlake.storage.scratch import ScratchDirectory

_T = TypeVar("_T")

_SCRATCH_WRITE_CONF = {
    # Hashes and token IDs compress poorly with the default codec or dictionary encoding.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # Upstream shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def document_key() -> Column:
    """Return a sortable key that identifies a document even if IDs are null or duplicated."""
    return struct(col("doc_id"), xxhash64("text").alias("version"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's `key` and `text`."""
    return docs.select(document_key().alias("key"), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each document's `key` and full `row`, nested in a struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def build_keyed_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema from the `key` field of `rows`, followed by the fields in `columns_ddl`."""
    return StructType([rows.schema["key"], *StructType.fromDDL(columns_ddl)])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row instead of per array element."""
    return transform(array(value), lambda x: func(x))[0]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], _T]
) -> Callable[[], _T]:
    """Return a getter that calls `factory` once per Python worker instead of once per task."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> _T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def sum_over_tasks(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the per-partition vectors from `summarize`. Only the total is collected to the driver."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = summarize(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    partial_sums = rows.mapInArrow(emit_nonzero_entries, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def store(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write a DataFrame to the shared checkpoint directory and read it back."""
    return _save_to_scratch(
        rows, ScratchDirectory.for_session(rows.sparkSession, label)
    )


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame like `store`, deleting its files when the context exits."""
    with ScratchDirectory.for_session(rows.sparkSession, label) as scratch:
        yield _save_to_scratch(rows, scratch)


def _save_to_scratch(rows: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name, None) for name in _SCRATCH_WRITE_CONF}
    try:
        for name, value in _SCRATCH_WRITE_CONF.items():
            conf.set(name, value)
        return scratch.save(rows)
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
