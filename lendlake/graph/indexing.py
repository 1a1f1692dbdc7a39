"""Assign integer IDs to graph nodes, so iterations shuffle integers instead of addresses."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    monotonically_increasing_id,
    xxhash64,
)

from lendlake.storage.scratch import ScratchDirectory, materialize


class Graph(NamedTuple):
    """A graph with integer node IDs.

    `nodes` has the scope columns, `user` and the ID `node`; `edges` has `src` and `dst`.
    """

    nodes: DataFrame
    edges: DataFrame


def index_graph(address_edges: DataFrame, scope_columns: Sequence[str]) -> Graph:
    """Build a graph from `sender` to `recipient` edges, with one node per wallet and scope.

    Other input columns are kept as edge attributes. IDs are assigned in address hash order, which
    is stable across retries and independent of the topology; label propagation relies on this.
    """
    node_key = [*scope_columns, "user"]
    with ScratchDirectory.for_session(address_edges.sparkSession, "links") as scratch:
        edges = scratch.save(address_edges)
        nodes = materialize(
            edges.select(
                *scope_columns, explode(array("sender", "recipient")).alias("user")
            )
            .distinct()
            .sortWithinPartitions(xxhash64(*node_key), *node_key)
            .withColumn("node", monotonically_increasing_id()),
            "nodes",
        )
        for address_column, id_column in (("sender", "src"), ("recipient", "dst")):
            node_ids = nodes.withColumnsRenamed(
                {"user": address_column, "node": id_column}
            )
            edges = edges.join(node_ids, [*scope_columns, address_column]).drop(
                address_column
            )
        return Graph(nodes, materialize(edges.drop(*scope_columns), "edges"))


def filter_intra_group_edges(
    edges: DataFrame, node_groups: DataFrame, group_column: str
) -> DataFrame:
    """Keep edges whose endpoints share a `group_column` value, and add that column to them."""
    src, dst = (
        node_groups.select(col("node").alias(endpoint), group_column)
        for endpoint in ("src", "dst")
    )
    return edges.join(src, "src").join(dst, ["dst", group_column])
