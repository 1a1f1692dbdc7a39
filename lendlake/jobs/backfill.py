"""Backfill the early mints and redeems that exist only as raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendlake.plans import logs
from lendlake.plans.actions import event_day
from lendlake.storage.scratch import ScratchDirectory
from lendlake.storage.tables import Table


def store_backfill(backfill_logs: DataFrame, events: Table, quarantine: Table) -> None:
    """Write decoded logs to `events` and rejected logs, with their status, to `quarantine`.

    Both tables are overwritten, so reruns are idempotent. The raw logs are scanned once.
    """
    with ScratchDirectory.for_session(
        backfill_logs.sparkSession, "backfill"
    ) as scratch:
        decoded = scratch.save(backfill_logs)
        events.overwrite(logs.recovered_events(decoded).select("*", event_day()))
        quarantine.overwrite(logs.get_rejected_logs(decoded).select("*", event_day()))
