"""SCD Type 2 history of wallet segments, with one row per interval of unchanged segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lendlake.functions.times import DAY
from lendlake.keys import WALLET_KEY
from lendlake.operators.rows import union_by_name
from lendlake.operators.timelines import clip_intervals, merge_adjacent_intervals
from lendlake.plans.segments import SEGMENTS, in_any_segment
from lendlake.storage.tables import Table

_STORED_COLUMN_NAMES = {"day": "valid_from", "next_update_day": "valid_to"}


class SegmentVersions:
    """Segment versions partitioned by `valid_to`, so merging new days skips older partitions.

    `valid_to` is never null in storage: open versions end on the day after the last merged day.
    This allows any period to be merged again, in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, partition_by="valid_to")

    def merge(
        self, segment_history: DataFrame, first_day: date, last_day: date
    ) -> None:
        """Replace a period's versions from `segment_history`, extending or closing adjacent ones."""
        end_exclusive = last_day + DAY
        updates = clip_intervals(
            segment_history.filter(in_any_segment()), first_day, end_exclusive
        )
        self.table.prepare(updates.withColumnsRenamed(_STORED_COLUMN_NAMES).schema)

        affected_versions = self.table.read().filter(col("valid_to") >= first_day)
        stored = affected_versions.withColumnsRenamed(
            {new: old for old, new in _STORED_COLUMN_NAMES.items()}
        )
        intervals = union_by_name(
            [
                clip_intervals(stored, None, first_day),
                updates,
                clip_intervals(stored, end_exclusive, None),
            ]
        )
        self.table.rewrite(
            merge_adjacent_intervals(
                intervals, WALLET_KEY, SEGMENTS
            ).withColumnsRenamed(_STORED_COLUMN_NAMES),
            replacing=self.table.partitions_of(affected_versions),
        )

    def end(self) -> date | None:
        """Return the latest stored `valid_to` (exclusive), or None if there are no versions."""
        return (
            self.table.read().agg(F.max("valid_to")).first()[0]
            if self.table.exists()
            else None
        )

    def read(self, as_of: date) -> DataFrame:
        """Return the version history up to `as_of`. Versions active that day have a null `valid_to`."""
        valid_to = when(col("valid_to") <= as_of, col("valid_to"))
        return (
            self.table.read()
            .filter(col("valid_from") <= as_of)
            .withColumn("valid_to", valid_to)
        )
