"""Wallet transfer graph analyses: clustering, influence, ring detection and seizure tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, zeroifnull

from lendlake.graph.components import (
    connected_components,
    strongly_connected_components,
)
from lendlake.graph.indexing import filter_intra_group_edges, index_graph
from lendlake.graph.pagerank import visits
from lendlake.graph.reachability import find_earliest_arrivals
from lendlake.keys import MARKET_KEY, POSITION_KEY, WALLET_KEY
from lendlake.operators.lookups import lookup_join
from lendlake.plans.actions import is_wallet

_CHAIN_KEY = ["blockchain"]
_PARTY_COLUMNS = ["sender", "recipient"]


def wallet_transfers(share_transfers: DataFrame) -> DataFrame:
    """Return share transfers from one wallet (`sender`) to another (`recipient`), keeping duplicates."""
    sender = col("sender")
    recipient = col("recipient")
    return (
        share_transfers.withColumnsRenamed(
            {"from_address": "sender", "to_address": "recipient"}
        )
        .filter(is_wallet(sender) & is_wallet(recipient) & (sender != recipient))
        .select(
            *MARKET_KEY, *_PARTY_COLUMNS, "tx_hash", "evt_index", "block_time", "amount"
        )
    )


def find_clusters(transfers: DataFrame) -> DataFrame:
    """Group wallets into connected components per blockchain, identified by their smallest address."""
    graph = index_graph(
        transfers.select(*_CHAIN_KEY, *_PARTY_COLUMNS).distinct(), _CHAIN_KEY
    )
    members = graph.nodes.join(connected_components(graph.edges), "node")
    clusters = members.groupBy("component").agg(
        F.min("user").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        *WALLET_KEY, "cluster_id", "cluster_size"
    )


def compute_influence(transfers: DataFrame) -> DataFrame:
    """Compute each wallet's PageRank `score` on its blockchain and its count of distinct `senders`."""
    address_edges = (
        transfers.distinct()
        .groupBy(*_CHAIN_KEY, *_PARTY_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    graph = index_graph(address_edges, _CHAIN_KEY)
    in_degrees = graph.edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("senders")
    )
    node_visits = graph.nodes.join(visits(graph), "node")
    chain_totals = node_visits.groupBy(*_CHAIN_KEY).agg(F.sum("visits").alias("total"))
    return lookup_join(
        node_visits.join(in_degrees, "node", "left"), chain_totals, _CHAIN_KEY
    ).select(
        *WALLET_KEY,
        (col("visits") / col("total")).alias("score"),
        zeroifnull("senders").alias("senders"),
    )


def find_transfer_rings(transfers: DataFrame) -> DataFrame:
    """Find each market's strongly connected components of two or more wallets, with transfer totals."""
    aggs = {"transfer_count": count("*"), "shares_moved": F.sum("amount")}
    address_edges = (
        transfers.distinct()
        .groupBy(*MARKET_KEY, *_PARTY_COLUMNS)
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    graph = index_graph(address_edges, MARKET_KEY)
    components = strongly_connected_components(graph.edges)
    # Singleton components have no internal edges, so the final inner join drops them.
    component_totals = (
        filter_intra_group_edges(graph.edges, components, "component")
        .groupBy("component")
        .agg(*[F.sum(name).alias(name) for name in aggs])
    )
    return (
        graph.nodes.join(components, "node")
        .groupBy(*MARKET_KEY, "component")
        .agg(F.min("user").alias("ring_id"), count("*").alias("ring_size"))
        .join(component_totals, "component")
        .drop("component")
    )


def trace_seizures(transfers: DataFrame, liquidations: DataFrame) -> DataFrame:
    """Find the wallets that seized shares could have reached, with the earliest arrival time.

    A seizure is a transfer from the borrower within a liquidation transaction; its recipient
    is flagged as `direct`.
    """
    seizure_key = ["blockchain", "tx_hash", "sender"]
    liquidated_borrowers = liquidations.select(
        "blockchain", "evt_tx_hash", "borrower"
    ).toDF(*seizure_key)
    address_edges = (
        lookup_join(
            transfers,
            liquidated_borrowers.distinct().withColumn("seized", lit(True)),
            seizure_key,
        )
        .groupBy(*MARKET_KEY, *_PARTY_COLUMNS, col("block_time").alias("time"))
        .agg(bool_or(isnotnull("seized")).alias("seized"))
    )
    graph = index_graph(address_edges, MARKET_KEY)
    seeds = (
        graph.edges.filter("seized")
        .groupBy(col("dst").alias("node"))
        .agg(F.min("time").alias("reached_at"))
    )
    return (
        find_earliest_arrivals(graph.edges, seeds)
        .join(seeds.withColumnRenamed("reached_at", "seized_at"), "node", "left")
        .join(graph.nodes, "node")
        .select(*POSITION_KEY, "reached_at", isnotnull("seized_at").alias("direct"))
    )
