"""Query entry points that run each graph analysis on its input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.graph import wallets
from lendlake.plans.datasets import Datasets, Source


def wallet_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster wallets by share transfers, to count independent owners rather than addresses."""
    return wallets.find_clusters(
        wallets.wallet_transfers(Datasets.open(spark, source).share_transfers)
    )


def wallet_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Score wallets by PageRank on the transfer graph, which surfaces vaults and collectors."""
    return wallets.compute_influence(
        wallets.wallet_transfers(Datasets.open(spark, source).share_transfers)
    )


def circular_transfer_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of wallets that transfer a market's shares in cycles, a sign of wash trading."""
    return wallets.find_transfer_rings(
        wallets.wallet_transfers(Datasets.open(spark, source).share_transfers)
    )


def seized_share_tracing(spark: SparkSession, source: Source) -> DataFrame:
    """Trace where shares seized in liquidations could have gone, following transfers in time order."""
    datasets = Datasets.open(spark, source)
    transfers = wallets.wallet_transfers(datasets.share_transfers)
    return wallets.trace_seizures(transfers, datasets.inputs["liquidations"])
