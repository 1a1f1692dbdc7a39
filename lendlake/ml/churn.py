"""Predict churn: which recently active wallets will be inactive for the next four weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, log1p, when

from lendlake.functions.amounts import sum_if
from lendlake.keys import WALLET_KEY
from lendlake.ml.classifier import (
    EXAMPLE_KEY,
    HORIZON,
    get_cutoffs,
    expand_by_cutoff,
    train_and_score,
)
from lendlake.plans.actions import ACTIONS, event_day


def score_churn(
    actions: DataFrame, cutoff: date, training_weeks: int, model_dir: str
) -> DataFrame:
    """Return a `churn_score` for each wallet active in the four weeks before the cutoff.

    `churned` is the label observed in `actions` over the four weeks starting at the cutoff.
    """
    features = _build_feature_exprs()
    examples = _build_examples(actions, get_cutoffs(cutoff, training_weeks), features)
    return train_and_score(examples, list(features), cutoff, model_dir).selectExpr(
        *WALLET_KEY, "idle_days", "outcome AS churned", "probability AS churn_score"
    )


def _build_examples(
    actions: DataFrame, cutoffs: Sequence[date], features: dict[str, Column]
) -> DataFrame:
    wallet_days = actions.groupBy(*WALLET_KEY, event_day()).agg(
        *[count_if(col("action") == action).alias(action) for action in ACTIONS]
    )
    days_ago = col("days_ago")
    return (
        expand_by_cutoff(wallet_days, cutoffs)
        .filter(days_ago > -HORIZON.days)
        .groupBy(*EXAMPLE_KEY)
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            bool_and(days_ago > 0).alias("outcome"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(col("idle_days") <= HORIZON.days)
    )


def _build_feature_exprs() -> dict[str, Column]:
    """Build log-scaled aggregates of a wallet's recency, age and activity before a cutoff."""
    days_ago = col("days_ago")
    is_before_cutoff = days_ago > 0
    raw_features = {
        "recency": F.min(when(is_before_cutoff, days_ago)),
        "age": F.max(when(is_before_cutoff, days_ago)),
        "days_in_week": count_if(is_before_cutoff & (days_ago <= 7)),
        "days_in_horizon": count_if(is_before_cutoff & (days_ago <= HORIZON.days)),
        **{
            f"{action}_count": sum_if(is_before_cutoff, col(action))
            for action in ACTIONS
        },
    }
    return {name: log1p(feature) for name, feature in raw_features.items()}
