"""Sessionization of events by a maximum inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lendlake.functions.times import time_bucket
from lendlake.operators.lookups import lookup_join


def aggregate_event_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Aggregate events into one span (`started_at`, `ended_at`) per key and `gap`-sized bucket.

    All events in a bucket belong to the same session, so sessions can be derived from the spans.
    Even a hot key has at most one span per time bucket.
    """
    return (
        events.groupBy(*keys, time_bucket(col(time_col), gap).alias("_bucket"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *measures,
        )
        .drop("_bucket")
    )


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_start`, grouping spans that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        col("started_at") > max_prior_end + lit(gap)
    )
    flagged = spans.withColumn("session_start", when(is_new_session, col("started_at")))
    return flagged.withColumn("session_start", F.max("session_start").over(window))


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Assign each event to a session, identified by `session_start`."""
    spans = sessionize_spans(
        aggregate_event_spans(events, keys, time_col, gap), keys, gap
    ).select(
        *keys, time_bucket(col("started_at"), gap).alias("_bucket"), "session_start"
    )
    bucketed = events.withColumn("_bucket", time_bucket(col(time_col), gap))
    return lookup_join(bucketed, spans, [*keys, "_bucket"]).drop("_bucket")
