"""Predict which borrowers will be liquidated in the next four weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import (
    flag,
    is_finite,
    positive_part,
    safe_ratio,
    sum_if,
)
from lendlake.functions.times import DAY
from lendlake.keys import ACCOUNT_KEY, WALLET_KEY
from lendlake.ml.classifier import (
    EXAMPLE_KEY,
    HORIZON,
    get_cutoffs,
    expand_by_cutoff,
    train_and_score,
)
from lendlake.operators.timelines import expand_to_selected_days
from lendlake.plans import positions
from lendlake.plans.datasets import Datasets


def predict_liquidation_risk(data: Datasets, cutoff: date, model_dir: str) -> DataFrame:
    """Return a `risk` score for each wallet that has debt on the day before the cutoff.

    `liquidated` is the label observed in the input over the four weeks starting at the cutoff.
    """
    cutoffs = get_cutoffs(cutoff, data.settings.training_weeks)
    snapshot_dates = [day - DAY for day in cutoffs]
    history = data.known_before(cutoff)
    examples = (
        _get_borrowers(history, snapshot_dates)
        .join(_build_leverage_features(history, snapshot_dates), EXAMPLE_KEY, "left")
        .join(
            _build_liquidation_features_and_labels(
                data.inputs["liquidations"], cutoffs
            ),
            EXAMPLE_KEY,
            "left",
        )
        .fillna(0.0)
        .fillna(False)
    )
    features = [
        name for name in examples.columns if name not in (*EXAMPLE_KEY, "outcome")
    ]
    return train_and_score(examples, features, cutoff, model_dir).selectExpr(
        *WALLET_KEY, "outcome AS liquidated", "probability AS risk"
    )


def _get_borrowers(history: Datasets, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return the wallets with debt on each snapshot date, including in markets with no price."""
    return (
        expand_to_selected_days(
            positions.build_debt_history(
                history.user_events, since=min(snapshot_dates)
            ),
            snapshot_dates,
        )
        .filter(col("account_borrows") > 0)
        .groupBy(*WALLET_KEY, date_add("day", 1).alias("cutoff"))
        .agg(log(count("*")).alias("open_debts"))
    )


def _build_leverage_features(
    history: Datasets, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build loan-to-value and price exposure features, taking the maximum across a wallet's accounts."""
    deposit, debt = (
        positive_part(when(is_finite(col(name)), col(name)))
        for name in ("supply_balance_usd", "borrow_balance_usd")
    )
    is_volatile = ~col("underlying_token").contains(history.settings.stable_mark)
    snapshots = expand_to_selected_days(
        history.position_stretches(since=min(snapshot_dates)), snapshot_dates
    )
    accounts = (
        positions.with_balances(snapshots, history.market_info)
        .groupBy(*ACCOUNT_KEY, date_add("day", 1).alias("cutoff"))
        .agg(
            F.sum(deposit).alias("deposit"),
            F.sum(debt).alias("debt"),
            sum_if(is_volatile, deposit).alias("volatile"),
        )
        .filter(col("debt") > 0)
    )
    loan_to_value = least(zeroifnull(safe_ratio(col("debt"), col("deposit"))), lit(1.0))
    exposure = zeroifnull(safe_ratio(col("volatile"), col("deposit")))
    return accounts.groupBy(*EXAMPLE_KEY).agg(
        F.max(loan_to_value).alias("loan_to_value"),
        F.max(exposure).alias("exposure"),
        F.max(loan_to_value * exposure).alias("exposed_loan_to_value"),
        F.max(flag(col("debt") > col("deposit"))).alias("underwater"),
        log1p(F.sum("debt")).alias("debt_size"),
    )


def _build_liquidation_features_and_labels(
    liquidations: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Aggregate a wallet's liquidations before each cutoff and label its `outcome` over the horizon."""
    liquidation_days = liquidations.select(
        "blockchain", "borrower", "evt_block_date"
    ).toDF(*WALLET_KEY, "day")
    days_ago = col("days_ago")
    return (
        expand_by_cutoff(liquidation_days.distinct(), cutoffs)
        .groupBy(*EXAMPLE_KEY)
        .agg(
            log1p(count_if(days_ago > 0)).alias("days_liquidated"),
            bool_or(days_ago.between(1 - HORIZON.days, 0)).alias("outcome"),
        )
    )
