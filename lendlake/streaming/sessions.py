"""Streaming sessionization of wallet activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
    to_date,
)

from lendlake.functions.times import DAY
from lendlake.keys import EVENT_KEY, WALLET_KEY
from lendlake.operators.sessions import aggregate_event_spans, sessionize_spans
from lendlake.plans.actions import acting_user, event_day
from lendlake.sources.families import drop_family_mismatches
from lendlake.sources.inputs import Inputs
from lendlake.storage.tables import Table
from lendlake.streaming.base import CountingJob

SESSION_GAP = timedelta(minutes=30)


class WalletSessions(CountingJob):
    """Sessionizes events per wallet and blockchain, splitting on gaps of more than 30 minutes.

    Sessions are partitioned by end date. New events are aggregated into partial sessions and
    merged with the existing ones, so a late event can extend a session or merge two.
    """

    row_id = EVENT_KEY

    def select(self, streams: Inputs) -> DataFrame:
        return drop_family_mismatches(streams["user_events"], self.settings).select(
            *EVENT_KEY,
            event_day(),
            acting_user().alias("user"),
            "evt_block_time",
            "event_name",
            "contract_address",
        )

    def add(self, df: DataFrame, change: str) -> None:
        new_sessions = aggregate_event_spans(
            df,
            WALLET_KEY,
            "evt_block_time",
            SESSION_GAP,
            count("*").alias("event_count"),
            count_if(col("event_name") == "borrow").alias("borrow_count"),
            collect_set("contract_address").alias("markets"),
        ).withColumn("day", to_date("ended_at"))
        sessions_table = self.table("sessions")
        sessions_table.prepare(new_sessions.schema)
        if days := _get_affected_days(sessions_table, new_sessions):
            merged_sessions = _merge_sessions(
                sessions_table.read(days).unionByName(new_sessions)
            )
            sessions_table.rewrite(merged_sessions, replacing=days, change=change)

    def read(self) -> DataFrame:
        sessions = self.table("sessions").read()
        market_count = size("markets").cast("long")
        return sessions.withColumn("market_count", market_count).drop("markets", "day")


def _get_affected_days(sessions_table: Table, new_sessions: DataFrame) -> set[date]:
    """Return the end dates of new sessions and of existing sessions that may merge with them."""
    days = sessions_table.partitions_of(new_sessions)
    if not days:
        return set()
    time_bounds = new_sessions.groupBy(*WALLET_KEY).agg(
        (F.min("started_at") - lit(SESSION_GAP)).alias("earliest"),
        (F.max("ended_at") + lit(SESSION_GAP)).alias("latest"),
    )
    merge_candidates = (
        sessions_table.read()
        .filter(col("day") >= min(days) - DAY)
        .join(time_bounds, WALLET_KEY)
        .filter("ended_at >= earliest AND started_at <= latest")
    )
    return {*days, *sessions_table.partitions_of(merge_candidates)}


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessionize_spans(sessions, WALLET_KEY, SESSION_GAP)
        .groupBy(*WALLET_KEY, col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("borrow_count").alias("borrow_count"),
            array_distinct(flatten(collect_set("markets"))).alias("markets"),
        )
        .withColumn("day", to_date("ended_at"))
    )
