"""Weighted PageRank, computed by propagating only the residual mass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, greatest, least, lit, try_divide

from lendlake.graph.indexing import Graph
from lendlake.operators.lookups import lookup_join
from lendlake.operators.rows import combine_totals, union_by_name
from lendlake.storage.scratch import materialize

# All steps in a sweep reuse one shuffle of the edges. 12 is a multiple of most short cycle lengths.
_STEPS_PER_SWEEP = 12
_STATE_KEY = ["node", "relay"]


def visits(
    graph: Graph,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    hub_edges: int = 1_000_000,
) -> DataFrame:
    """Compute the expected `visits` to each `node` when one random walk starts at every node.

    A walk follows an edge, chosen by `weight`, with probability `damping` and otherwise terminates.
    It also terminates at dangling nodes. Normalizing visits to sum to 1 over any isolated subgraph
    gives that subgraph's PageRank, so no step needs a global aggregation.

    A node becomes inactive once its absolute residual is at most `tolerance`. To converge faster
    on cycles, a node uses the fraction of mass that returned to it to push all future returns in
    advance. Any extrapolation error stays in the residual for the next sweep, so this saves steps
    without changing the result.
    """
    transitions = materialize(
        _build_transitions(graph, damping, hub_edges), "transitions"
    )
    active = graph.nodes.selectExpr(
        "node", "0L AS relay", "1D AS waiting", "0D AS returning"
    )
    sweeps = []
    while not sweeps or not active.isEmpty():
        sweeps.append(materialize(_sweep(active, transitions, damping), "visits"))
        active = sweeps[-1].filter(F.abs("waiting") > tolerance)
    return (
        union_by_name(sweeps)
        .filter("relay = 0")
        .groupBy("node")
        .agg(F.sum("visits").alias("visits"))
    )


def _sweep(active: DataFrame, transitions: DataFrame, damping: float) -> DataFrame:
    """Propagate the residuals of the active nodes for one sweep.

    Returns the `visits` accumulated, the new residual (`waiting`) and the return ratio (`returning`).
    """
    pushed = active.selectExpr(
        *_STATE_KEY, "waiting", "waiting / (1 - returning) AS sent"
    )
    walks = pushed.selectExpr(*_STATE_KEY, "sent AS moving", "0D AS visits")
    for _ in range(_STEPS_PER_SWEEP):
        # A sort-merge join reuses the previous step's partitioning, avoiding an extra shuffle.
        contributions = (
            walks.join(transitions.hint("merge"), _STATE_KEY)
            .filter("stays OR moving != 0")
            .selectExpr(
                "to.*",
                "chance * moving AS moving",
                "if(stays, visits + moving, 0) visits",
            )
        )
        walks = combine_totals(contributions, _STATE_KEY)
    return_ratio = greatest(try_divide("moving", "sent"), lit(0.0))
    return combine_totals(union_by_name([pushed, walks]), _STATE_KEY).select(
        *_STATE_KEY,
        "visits",
        expr("zeroifnull(waiting - sent) + moving AS waiting"),
        least(return_ratio, lit(damping**_STEPS_PER_SWEEP)).alias("returning"),
    )


def _build_transitions(graph: Graph, damping: float, hub_edges: int) -> DataFrame:
    """Build the transition probabilities (`chance`) from each (node, relay) state `to` the next.

    Each state also gets a self-loop, flagged `stays`, that carries its visit count forward.

    To avoid task skew, a hub's edges are salted across several relays. Relay 0 is the node itself,
    and forwards its mass to the other relays.
    """
    relay_count = ceil(count("*") / hub_edges).alias("relays")
    source_stats = graph.edges.groupBy("src").agg(
        F.sum("weight").alias("total"), relay_count
    )
    edge_transitions = lookup_join(graph.edges, source_stats, ["src"]).selectExpr(
        "src AS node",
        "pmod(xxhash64(dst), relays) AS relay",
        "struct(dst AS node, 0L AS relay) AS to",
        f"{damping}D * weight / total AS chance",
        "false AS stays",
    )
    extra_relays = source_stats.filter("relays > 1").selectExpr(
        "src", "explode(sequence(1L, relays - 1))"
    )
    extra_relays = extra_relays.toDF(*_STATE_KEY)
    to_state_expr = "struct(node, relay) AS to"
    relay_transitions = extra_relays.selectExpr(
        "node", "0L AS relay", to_state_expr, "1D AS chance", "false AS stays"
    )
    states = graph.nodes.selectExpr("node", "0L AS relay").union(extra_relays)
    self_loops = states.selectExpr("*", to_state_expr, "0D AS chance", "true AS stays")
    return union_by_name([edge_transitions, relay_transitions, self_loops])
