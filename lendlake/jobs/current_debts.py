"""Maintain a table of each position's current debt from events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from lendlake.keys import POSITION_KEY
from lendlake.operators.rows import get_latest_per_key
from lendlake.plans.positions import DEBT_ORDER
from lendlake.storage.layers import LayeredTable
from lendlake.storage.scratch import ScratchDirectory
from lendlake.storage.tables import Table


class CurrentDebts:
    """The latest reported debt per position.

    The latest event by `DEBT_ORDER` is kept regardless of its batch, so merges are idempotent and
    independent of batch order and size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._debts = LayeredTable(spark, path, _get_latest_debts)

    def merge(self, debt_events: DataFrame) -> None:
        """Upsert a batch: insert new positions and update those that have a later event."""
        self._debts.add(debt_events)

    def load_by_month(self, debt_events: DataFrame) -> None:
        """Upsert a long history in one batch per ingestion month, oldest first, scanning it once."""
        spark = debt_events.sparkSession
        self._debts.prepare(debt_events)
        events_with_month = debt_events.withColumn(
            "month", trunc(to_date("ingested_at"), "month")
        )
        with ScratchDirectory.for_session(spark, "debt-months") as scratch:
            staging_table = Table(spark, scratch.path, partition_by="month")
            staging_table.overwrite(
                get_latest_per_key(
                    events_with_month, [*POSITION_KEY, "month"], DEBT_ORDER
                )
            )
            for month in staging_table.days():
                self.merge(staging_table.read([month]))

    def read(self) -> DataFrame:
        """Return one row per position, including those whose debt is 0 or unknown."""
        return self._debts.read()


def _get_latest_debts(debt_events: DataFrame) -> DataFrame:
    return get_latest_per_key(debt_events, POSITION_KEY, DEBT_ORDER)
