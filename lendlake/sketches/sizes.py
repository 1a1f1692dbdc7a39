"""Approximate action size quantiles and heavy-hitter detection for transfer senders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, percentile_approx

from lendlake.functions.amounts import is_finite
from lendlake.keys import MARKET_KEY

_PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the count error is below 0.05% of a blockchain's transfers.
_TRACKED_SENDERS = 10_000


def estimate_action_size_quantiles(valued_actions: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of `amount_usd` per market and action."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx("amount_usd", probabilities, _QUANTILE_ACCURACY)
    return (
        valued_actions.filter(is_finite(col("amount_usd")))
        .groupBy(*MARKET_KEY, "action")
        .agg(
            count("*").alias("action_count"),
            *[
                quantiles[i].alias(f"p{percentile}_usd")
                for i, percentile in enumerate(_PERCENTILES)
            ],
            F.max("amount_usd").alias("max_usd"),
        )
    )


def find_heavy_senders(
    token_transfers: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return senders estimated to account for at least `min_share` of a blockchain's transfers.

    The default threshold includes every sender above 1% and excludes every sender below 0.5%.
    """
    top_k = math.ceil(1 / min_share)
    top_senders = expr(f"approx_top_k(from_address, {top_k}, {_TRACKED_SENDERS})")
    sender_counts = inline("frequent").alias("sender", "approx_transfers")
    return (
        token_transfers.filter(col("from_address").isNotNull())
        .groupBy("blockchain")
        .agg(top_senders.alias("frequent"), count("*").alias("chain_transfers"))
        .select("blockchain", sender_counts, "chain_transfers")
        .filter(col("approx_transfers") >= min_share * col("chain_transfers"))
    )
