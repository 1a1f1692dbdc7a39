"""Cluster wallets by behaviour into groups such as passive suppliers and active borrowers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count_if,
    lit,
    log1p,
    size,
    stddev_pop,
)

from lendlake.keys import WALLET_KEY
from lendlake.plans.actions import event_day
from lendlake.storage.scratch import materialize

_ACTION_BY_COUNT_COLUMN = {
    "supplies": "supply",
    "redeems": "redeem",
    "borrows": "borrow",
    "repays": "repay",
}
COUNT_COLUMNS = [*_ACTION_BY_COUNT_COLUMN, "market_count", "active_days"]


def build_wallet_profiles(actions: DataFrame) -> DataFrame:
    """Count each wallet's actions of each type, distinct markets and active days."""
    return actions.groupBy(*WALLET_KEY).agg(
        *[
            count_if(col("action") == action).alias(name)
            for name, action in _ACTION_BY_COUNT_COLUMN.items()
        ],
        # Markets and days have low cardinality; two distinct counts would triple the shuffled rows.
        size(collect_set("vtoken_address")).cast("long").alias("market_count"),
        size(collect_set(event_day())).cast("long").alias("active_days"),
    )


def fit_clusters(
    profiles: DataFrame, path: str, num_clusters: int = 6, seed: int = 0
) -> None:
    """Fit k-means to the standardised log counts, and save the scaler and centroids to `path`.

    Most wallets share their counts with many others, so points are deduplicated and weighted by
    their number of wallets.
    """
    preprocessor = PipelineModel(
        [
            _fit_standardiser(profiles),
            VectorAssembler(
                inputCols=[f"scaled_{name}" for name in COUNT_COLUMNS],
                outputCol="features",
            ),
        ]
    )
    points = materialize(
        profiles.groupBy(*COUNT_COLUMNS).count().orderBy(*COUNT_COLUMNS), "points"
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=200,
        weightCol="count",
        predictionCol="group_no",
    )
    # The block solver fails if there are fewer distinct points than clusters.
    k_means.setSolver("row")
    PipelineModel(
        [*preprocessor.stages, k_means.fit(preprocessor.transform(points))]
    ).save(path)


def assign_clusters(profiles: DataFrame, path: str) -> DataFrame:
    """Add the `group_no` of the nearest centroid in the saved model."""
    return (
        PipelineModel.load(path)
        .transform(profiles)
        .select(*profiles.columns, "group_no")
    )


def behaviour_groups(actions: DataFrame, path: str) -> DataFrame:
    """Fit a model, save it to `path` and return each wallet's profile and cluster."""
    profiles = materialize(build_wallet_profiles(actions), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("group_no", lit(0))
    fit_clusters(profiles, path)
    return assign_clusters(profiles, path)


def _fit_standardiser(profiles: DataFrame) -> SQLTransformer:
    """Fit a scaler to mean 0 and population variance 1; `StandardScaler` uses sample variance."""
    moments = profiles.agg(
        *[array(avg(log1p(name)), stddev_pop(log1p(name))) for name in COUNT_COLUMNS]
    ).first()
    scaled_exprs = [
        f"(log1p({name}) - {mean!r}D) * {1 / stddev if stddev > 1e-12 else 0.0!r}D AS scaled_{name}"
        for name, (mean, stddev) in zip(COUNT_COLUMNS, moments, strict=True)
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )
