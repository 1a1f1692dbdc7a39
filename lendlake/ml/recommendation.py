"""Market recommendations for wallets, using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from lendlake.keys import MARKET_KEY
from lendlake.operators.rows import union_by_name, get_top_n_per_key
from lendlake.storage.scratch import materialize

# Pseudo-count of users that smooths a market's co-occurrence rates toward global popularity.
_SMOOTHING_USERS = 10


def recommend_markets(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend the top N markets for each user, excluding those in their action history.

    A candidate's `score` is the smoothed fraction of a market's users who also use the candidate,
    averaged over the user's markets. Scores are computed once per distinct *basket* (a user's set
    of markets), avoiding pairwise user comparisons. Markets that share no users with a basket are
    scored by popularity alone, so only the most popular can reach the top N and need scoring.
    """
    basket = sort_array(collect_set(struct(*MARKET_KEY))).alias("basket")
    users = materialize(history.groupBy("user").agg(basket), "baskets")
    baskets = users.groupBy("basket").agg(count("*").alias("users"))
    memberships = baskets.withColumn("market", explode("basket"))
    markets = materialize(_rank_markets_by_popularity(memberships), "popularity")

    weight = (1 / ((col("fans") + _SMOOTHING_USERS) * size("basket"))).alias("weight")
    weighted = memberships.join(markets, "market").select("basket", "market", weight)
    related = weighted.join(
        materialize(_count_shared_users(memberships), "shared-users"), "market"
    )
    related = related.select("basket", "candidate", expr("weight * shared AS evidence"))
    popular = (
        baskets.withColumn("rank", explode(sequence(lit(1), size("basket") + top_n)))
        .join(markets, "rank")
        .select("basket", col("market").alias("candidate"), lit(0.0).alias("evidence"))
    )

    prior = col("fans") / users.count()
    scores = (
        union_by_name([related, popular])
        .filter(~array_contains("basket", col("candidate")))
        .groupBy("basket", "candidate")
        .agg(F.sum("evidence").alias("evidence"))
        .join(weighted.groupBy("basket").agg(F.sum("weight").alias("weight")), "basket")
        .join(markets.withColumnRenamed("market", "candidate"), "candidate")
        .withColumn("score", col("evidence") + _SMOOTHING_USERS * prior * col("weight"))
    )
    top_candidates = get_top_n_per_key(
        scores, ["basket"], [desc("score"), "candidate"], top_n
    )
    return users.join(materialize(top_candidates, "suggestions"), "basket").select(
        "user", "place", "candidate.*", "score"
    )


def _rank_markets_by_popularity(memberships: DataFrame) -> DataFrame:
    """Return each `market` with its user count (`fans`) and 1-based popularity `rank`."""
    counts = memberships.groupBy("market").agg(F.sum("users").alias("fans"))
    return counts.withColumn(
        "rank", row_number().over(Window.orderBy(desc("fans"), "market"))
    )


def _count_shared_users(memberships: DataFrame) -> DataFrame:
    """Count the users shared by each co-occurring (`market`, `candidate`) pair."""
    return (
        memberships.withColumn("candidate", explode("basket"))
        .groupBy("market", "candidate")
        .agg(F.sum("users").alias("shared"))
    )
