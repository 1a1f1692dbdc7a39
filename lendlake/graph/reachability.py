"""Temporal reachability: earliest arrival times along time-respecting paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, lit, when

from lendlake.operators.lookups import lookup_join
from lendlake.operators.rows import union_by_name
from lendlake.storage.scratch import IterationCheckpoints, materialize

# Don't build shortcuts through nodes above this degree: one task would have to sort all their edges.
_HUB_DEGREE_THRESHOLD = 100_000


def find_earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `node` reachable from `seeds`, with its earliest arrival time as `reached_at`.

    `edges` has `src`, `dst` and `time`, and `seeds` has `node` and `reached_at`. An edge can be
    traversed if its source was reached strictly before its time. Each iteration expands only the
    frontier: the nodes whose arrival time has just improved.
    """
    min_start_time = seeds.select(F.min("reached_at")).scalar()
    edges = edges.filter(col("time") > min_start_time)
    single_hops = edges.selectExpr("src", "dst", "time AS departs", "time AS arrives")
    paths = union_by_name([single_hops, *_build_shortcuts(edges)])
    min_aggs = [F.min(name).alias(name) for name in ("reached_at", "previous")]
    checkpoints = IterationCheckpoints("arrivals")
    candidates = seeds.withColumn(
        "previous", lit(None).cast(seeds.schema["reached_at"].dataType)
    )
    while True:
        reached = checkpoints.save(candidates.groupBy("node").agg(*min_aggs))
        frontier = reached.filter("previous IS NULL OR reached_at < previous")
        if frontier.isEmpty():
            return reached.drop("previous")
        frontier_paths = paths.join(
            frontier, expr("src = node AND departs > reached_at")
        )
        candidates = union_by_name(
            [
                reached.selectExpr("node", "reached_at", "reached_at AS previous"),
                frontier_paths.selectExpr("dst AS node", "arrives AS reached_at"),
            ]
        )


def _build_shortcuts(edges: DataFrame) -> list[DataFrame]:
    """Build paths that extend each edge by 1, 2, 4, ... hops, at most one per length and edge.

    Shortcuts are valid paths, so they don't change the result, but they let a chain of n wallets
    be traversed in about log n iterations instead of n.
    """
    shortcuts = []
    jumps = materialize(_find_next_edges(edges), "jumps")
    while not jumps.isEmpty():
        shortcuts.append(
            jumps.selectExpr(
                "first.src", "last.dst", "first.time departs", "last.time arrives"
            )
        )
        doubled_jumps = jumps.toDF("first", "middle").join(
            jumps.toDF("middle", "last"), "middle"
        )
        jumps = materialize(doubled_jumps.select("first", "last"), "jumps")
    return shortcuts


def _find_next_edges(edges: DataFrame) -> DataFrame:
    """Pair each edge (`first`) with its earliest successor edge (`last`) that is not a dead end."""
    last_departures = edges.groupBy(col("src").alias("dst")).agg(
        F.max("time").alias("latest")
    )
    extendable_edges = lookup_join(edges, last_departures, ["dst"]).filter(
        "latest > time"
    )
    endpoints_expr = "stack(2, src, false, dst, true) AS (node, arrives)"
    incident_edges = extendable_edges.selectExpr(
        "struct(src, dst, time) AS edge", endpoints_expr
    )
    hubs = (
        incident_edges.groupBy("node")
        .count()
        .filter(col("count") > _HUB_DEGREE_THRESHOLD)
    )

    latest_first_window = Window.partitionBy("node").orderBy(
        desc("edge.time"), desc("arrives"), "edge"
    )
    outgoing_edge = when(~col("arrives"), col("edge"))
    return (
        incident_edges.join(hubs, "node", "left_anti")
        .withColumn(
            "last", last(outgoing_edge, ignorenulls=True).over(latest_first_window)
        )
        .filter("arrives AND last IS NOT NULL")
        .selectExpr("edge AS first", "last")
        .distinct()
    )
