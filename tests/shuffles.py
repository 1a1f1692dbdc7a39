"""Test helpers for capturing DataFrame writes and inspecting shuffle metrics."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int


def capture_writes(monkeypatch, column: str) -> list[DataFrame]:
    """Return a list that collects DataFrames containing `column` as they are written to Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if column in writer._df.columns:
            written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and return the total rows written by shuffles that include `column`."""
    df.collect()
    shuffles = _iter_shuffles(df._jdf.queryExecution().executedPlan())
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


def _iter_shuffles(node) -> Iterator[Shuffle]:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    elif node_type == "ShuffleExchangeExec":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(set(node.schema().fieldNames()), records_written)
    for i in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(i))
