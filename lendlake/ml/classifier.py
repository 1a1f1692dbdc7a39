"""Logistic regression for a wallet's outcome in the four weeks starting at a cutoff date.

Training examples use the same features computed at earlier cutoffs, whose four-week label windows
have ended by the prediction date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, lit

from lendlake.keys import WALLET_KEY
from lendlake.storage.scratch import materialize

HORIZON = timedelta(days=28)
EXAMPLE_KEY = [*WALLET_KEY, "cutoff"]

_L2_PENALTY = 0.02
_PRIOR_WEIGHT = 1e-3


def get_cutoffs(cutoff: date, training_weeks: int) -> list[date]:
    """Return the weekly training cutoffs, followed by the prediction cutoff."""
    latest = cutoff - HORIZON
    return [
        *(
            latest - timedelta(weeks=offset)
            for offset in reversed(range(training_weeks))
        ),
        cutoff,
    ]


def expand_by_cutoff(wallet_days: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Repeat each row per `cutoff` and add `days_ago`, which is <= 0 on or after the cutoff."""
    return wallet_days.withColumn("cutoff", explode(lit(list(cutoffs)))).withColumn(
        "days_ago", datediff("cutoff", "day")
    )


def new_model_path(model_dir: str, day: date) -> str:
    """Return a unique model path, so that saving never overwrites an earlier model."""
    return f"{model_dir}/{day}-{uuid4().hex[:12]}"


def train(examples: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit a logistic regression for the boolean `outcome` label and save the model to `path`."""
    weighted = examples.selectExpr(
        *features, "double(outcome) AS outcome", "1D AS weight"
    )
    # One low-weight example per class keeps the fit defined if the training data lacks a class.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *[lit(0.0) for _ in features], col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(
            labelCol="outcome", weightCol="weight", regParam=_L2_PENALTY, tol=1e-4
        ),
    ]
    Pipeline(stages=stages).fit(weighted.union(prior)).save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Add the positive-class `probability` that the saved model predicts for each example."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return (
        PipelineModel.load(path)
        .transform(examples)
        .select(*examples.columns, probability)
    )


def train_and_score(
    examples: DataFrame, features: Sequence[str], cutoff: date, model_dir: str
) -> DataFrame:
    """Train on the examples from earlier cutoffs and score those at `cutoff`."""
    materialized = materialize(examples, "examples")
    path = new_model_path(model_dir, cutoff)
    train(materialized.filter(col("cutoff") <= cutoff - HORIZON), features, path)
    return score(materialized.filter(col("cutoff") == cutoff), path)
