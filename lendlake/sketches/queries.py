"""Entry points that run each approximate query on its input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.datasets import Datasets, Source
from lendlake.sketches import sizes, wallets
from lendlake.storage.scratch import resolve_output_dir
from lendlake.storage.tables import Table


def approx_active_wallets(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write daily wallet sketches, then estimate active wallets per period from the sketches alone."""
    sketch_table = Table(
        spark, f"{resolve_output_dir(spark, target, 'sketches')}/wallet_sketches"
    )
    sketch_table.overwrite(
        wallets.build_daily_wallet_sketches(
            Datasets.open(spark, source).recorded_actions
        )
    )
    return wallets.estimate_active_wallets(sketch_table.read())


def approx_market_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of wallets shared by each pair of markets."""
    return wallets.estimate_market_overlap(
        Datasets.open(spark, source).recorded_actions
    )


def approx_action_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of USD amounts per market and action type."""
    return sizes.estimate_action_size_quantiles(
        Datasets.open(spark, source).valued_actions
    )


def approx_heavy_senders(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent transfer senders per blockchain, such as bots and routers."""
    return sizes.find_heavy_senders(
        Datasets.open(spark, source).inputs["token_transfers"]
    )
