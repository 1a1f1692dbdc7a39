"""Entry points that run each model on its input datasets.

By default, predictions cover the period ending on the as-of date, so that they can be evaluated
against actual outcomes. Set `cutoff` to the day after the as-of date to predict the future. Fitted
models are saved under `target`, or in a temporary directory scoped to the Spark application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.times import DAY
from lendlake.keys import MARKET_KEY
from lendlake.ml import (
    anomalies,
    behaviour,
    churn,
    debt_forecast,
    liquidation_risk,
    recommendation,
)
from lendlake.ml.classifier import HORIZON, new_model_path
from lendlake.plans.datasets import Datasets, Source
from lendlake.plans.ledger import ledger_to_entries
from lendlake.storage.scratch import resolve_output_dir


def liquidation_risk_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each borrower's probability of liquidation in the next four weeks."""
    data = Datasets.open(spark, source)
    model_dir = f"{resolve_output_dir(spark, target, 'models')}/liquidation_risk"
    return liquidation_risk.predict_liquidation_risk(
        data, cutoff or _get_default_cutoff(data), model_dir
    )


def wallet_churn_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each recently active wallet's probability of no activity in the next four weeks."""
    data = Datasets.open(spark, source)
    model_dir = f"{resolve_output_dir(spark, target, 'models')}/wallet_churn"
    cutoff = cutoff or _get_default_cutoff(data)
    return churn.score_churn(
        data.recorded_actions, cutoff, data.settings.training_weeks, model_dir
    )


def wallet_behaviour_groups(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Cluster wallets into six groups by activity type and frequency."""
    data = Datasets.open(spark, source)
    model_dir = f"{resolve_output_dir(spark, target, 'models')}/behaviour_groups"
    path = new_model_path(model_dir, data.settings.as_of)
    return behaviour.behaviour_groups(data.lending_actions, path)


def market_debt_forecast(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Forecast each market's total debt for the coming week."""
    data = Datasets.open(spark, source)
    default_cutoff = data.settings.as_of - (debt_forecast.FORECAST_DAYS - 1) * DAY
    return debt_forecast.forecast_debt(data.accrual_history, cutoff or default_cutoff)


def next_market_recommendation(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Recommend the three markets that each wallet is most likely to start using."""
    data = Datasets.open(spark, source)
    history = data.known_before(cutoff or _get_default_cutoff(data))
    actions = history.recorded_actions.join(history.markets, MARKET_KEY, "left_semi")
    return recommendation.recommend_markets(actions)


def unusual_wallet_days(spark: SparkSession, source: Source) -> DataFrame:
    """Score wallet-days by how far they exceed baseline activity, to detect manipulation early."""
    entries = ledger_to_entries(Datasets.open(spark, source).ledger)
    return anomalies.score_wallet_days(anomalies.compute_wallet_day_measures(entries))


def _get_default_cutoff(data: Datasets) -> date:
    return data.settings.as_of + DAY - HORIZON
