"""Connected and strongly connected components over edges with integer `src` and `dst` IDs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, shiftright, struct, when

from lendlake.graph.indexing import filter_intra_group_edges
from lendlake.operators.rows import union_by_name
from lendlake.storage.scratch import IterationCheckpoints, materialize

# Keep trimming while an iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, treating the edges as undirected.

    Uses label propagation with pointer jumping: besides its neighbours' labels, a node adopts the
    label of its parent (the node its label points to), and sends any smaller label back to that
    parent. Whole groups are relabelled at once, so the iteration count scales with the logarithm
    of a component's size rather than with its diameter.
    """

    def get_shortcut_labels(labels: DataFrame, changed: DataFrame) -> list[DataFrame]:
        return [
            _follow_pointer(labels, "label"),
            changed.selectExpr("previous AS node", "label"),
        ]

    undirected_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
    labels = _propagate_min_labels(
        undirected_edges,
        _initialize_labels(undirected_edges).drop("upstream"),
        get_shortcut_labels,
    )
    return labels.toDF("node", "component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with its `component`. Other nodes may appear as singletons.

    Nodes in a component share the same minimum ancestor and minimum descendant. If the two are
    equal, the component is resolved; edges between nodes that differ in either cannot be on a
    cycle. Each iteration therefore resolves at least one component per subgraph and splits the rest.
    """
    checkpoints = IterationCheckpoints("cycle-edges")
    components = [
        edges.select(col("src").alias("node"), col("dst").alias("component")).limit(0)
    ]
    edges = _trim_sources_and_sinks(edges.select("src", "dst"), checkpoints)
    while not edges.isEmpty():
        min_labels = materialize(_find_min_ancestor_and_descendant(edges), "extremes")
        is_resolved = col("extremes.ancestor") == col("extremes.descendant")
        components.append(
            min_labels.filter(is_resolved).selectExpr(
                "node", "extremes.ancestor AS component"
            )
        )
        unresolved_edges = filter_intra_group_edges(
            edges, min_labels.filter(~is_resolved), "extremes"
        )
        edges = _trim_sources_and_sinks(
            checkpoints.save(unresolved_edges.select("src", "dst")), checkpoints
        )
    return union_by_name(components)


def _initialize_labels(edges: DataFrame) -> DataFrame:
    """Return each `node`, its minimum predecessor `upstream`, and the lesser of them as `label`."""
    min_predecessor = F.min(when(col("node") == col("dst"), col("src")))
    return (
        edges.withColumn("node", explode(array("src", "dst")))
        .groupBy("node")
        .agg(
            min_predecessor.alias("upstream"),
            least("node", min_predecessor).alias("label"),
        )
        .withColumn("previous", col("node"))
    )


def _propagate_min_labels(
    edges: DataFrame,
    labels: DataFrame,
    get_shortcut_labels: Callable[[DataFrame, DataFrame], list[DataFrame]],
) -> DataFrame:
    """Propagate the minimum label along edges and shortcuts until convergence."""
    min_aggs = [F.min(name).alias(name) for name in labels.columns if name != "node"]
    checkpoints = IterationCheckpoints("labels")
    labels = checkpoints.save(labels)
    while not (changed := labels.filter("label < previous")).isEmpty():
        messages = edges.join(changed.selectExpr("node AS src", "label"), "src")
        candidates = [
            labels.selectExpr("node", "label", "label AS previous"),
            messages.selectExpr("dst AS node", "label"),
            *get_shortcut_labels(labels, changed),
        ]
        labels = checkpoints.save(
            union_by_name(candidates).groupBy("node").agg(*min_aggs)
        )
    return labels.select("node", "label")


def _follow_pointer(labels: DataFrame, pointer_column: str) -> DataFrame:
    """Return each node with the values of the node referenced by its `pointer_column`."""
    targets = labels.drop("previous").withColumnRenamed("node", "target")
    return (
        labels.selectExpr("node", f"{pointer_column} AS target")
        .join(targets, "target")
        .drop("target")
    )


def _find_min_ancestors(edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum ID among itself and its ancestors as `label`.

    Uses pointer jumping: each node also reads one ancestor's label, then points to that ancestor's
    ancestor. The distance doubles each time, so labels traverse paths and cycles in a logarithmic
    number of iterations.
    """
    return _propagate_min_labels(
        edges,
        _initialize_labels(edges),
        lambda labels, _: [_follow_pointer(labels, "upstream")],
    )


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Find each node's minimum ancestor and descendant in a single label propagation.

    Even node IDs encode the original graph and odd IDs encode the reversed graph.
    """
    forward = edges.selectExpr("2 * src AS src", "2 * dst AS dst")
    backward = edges.selectExpr("2 * dst + 1 AS src", "2 * src + 1 AS dst")
    label = shiftright("label", 1)
    ancestor, descendant = (
        F.min(when(col("node") % 2 == parity, label)) for parity in (0, 1)
    )
    return (
        _find_min_ancestors(forward.union(backward))
        .groupBy(shiftright("node", 1).alias("node"))
        .agg(
            struct(ancestor.alias("ancestor"), descendant.alias("descendant")).alias(
                "extremes"
            )
        )
    )


def _trim_sources_and_sinks(
    edges: DataFrame, checkpoints: IterationCheckpoints
) -> DataFrame:
    """Shrink the graph cheaply by repeatedly dropping the edges of source and sink nodes."""
    edge_count = edges.count()
    while edge_count:
        edges = checkpoints.save(
            edges.join(
                edges.selectExpr("dst AS src").distinct(), "src", "left_semi"
            ).join(edges.selectExpr("src AS dst").distinct(), "dst", "left_semi")
        )
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count > _TRIM_RATIO_THRESHOLD * previous_count:
            break
    return edges
