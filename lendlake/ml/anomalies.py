"""Detect days on which a wallet's activity is far above its baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import is_finite, positive_part, sum_if
from lendlake.keys import WALLET_KEY
from lendlake.operators.timelines import preceding_rows_window
from lendlake.plans.actions import ACTIONS, TRANSFER_IN, TRANSFER_OUT
from lendlake.storage.scratch import materialize

MEASURES = [
    *(f"{action}_usd" for action in ACTIONS),
    "transferred_usd",
    "transactions",
    "markets",
]

# Weight of the blockchain-wide prior, in days of the wallet's own history.
_PRIOR_DAYS = 3
# Floor on the log-scale standard deviation, so small changes in regular activity are not flagged.
_MIN_STDDEV = 0.25


def compute_wallet_day_measures(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries into USD volumes, transaction and market counts per wallet-day."""
    action = col("action")
    is_transfer = action.isin(TRANSFER_IN, TRANSFER_OUT)
    share_value = col("amount_vtoken") * col("exchange_rate") * col("price")
    value = when(is_transfer, share_value).otherwise(col("amount_usd"))
    usd = positive_part(when(is_finite(value), value))
    return entries.groupBy(*WALLET_KEY, "day").agg(
        *[sum_if(action == name, usd).alias(f"{name}_usd") for name in ACTIONS],
        sum_if(is_transfer, usd).alias("transferred_usd"),
        count_distinct("tx_hash").alias("transactions"),
        size(collect_set("vtoken_address")).cast("long").alias("markets"),
    )


def score_wallet_days(measures: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Add an anomaly `score`, its top contributor (`leading_measure`) and an `unusual` flag.

    Each log-transformed measure is compared with all of the wallet's earlier active days, smoothed
    towards the earlier days of its whole blockchain so that new wallets have a baseline too. Later
    days never affect a score. The score is the L2 norm of the positive z-scores; below-average
    activity does not contribute.
    """
    wallet_days = materialize(measures, "wallet-days")
    baselines = materialize(_compute_blockchain_baselines(wallet_days), "baselines")
    z_scores = [
        struct(_positive_z_score(name).alias("z"), lit(name).alias("name"))
        for name in MEASURES
    ]
    l2_norm = sqrt(aggregate("excesses.z", lit(0.0), lambda acc, z: acc + z * z))
    return (
        wallet_days.join(baselines, ["blockchain", "day"])
        .withColumn("excesses", array(*z_scores))
        .withColumn("score", l2_norm)
        .select(
            *wallet_days.columns,
            "score",
            when(col("score") > 0, array_max("excesses")["name"]).alias(
                "leading_measure"
            ),
            (col("score") >= threshold).alias("unusual"),
        )
    )


def _compute_blockchain_baselines(wallet_days: DataFrame) -> DataFrame:
    """Compute `usual`: each measure's log-scale mean and variance over a blockchain's earlier days.

    The first day has no history, so it uses its own statistics.
    """
    powers = {f"{name}_{n}": log1p(name) ** n for name in MEASURES for n in (1, 2)}
    daily_sums = wallet_days.groupBy("blockchain", "day").agg(
        count("*").alias("wallets"),
        *[F.sum(power).alias(name) for name, power in powers.items()],
    )
    history_window = preceding_rows_window(["blockchain"])

    def expanding_mean(sum_column: str) -> Column:
        past_mean = F.sum(sum_column).over(history_window) / F.sum("wallets").over(
            history_window
        )
        return coalesce(past_mean, col(sum_column) / col("wallets"))

    def compute_moments(name: str) -> Column:
        mean = expanding_mean(f"{name}_1")
        mean_square = expanding_mean(f"{name}_2")
        return struct(
            mean.alias("mean"), positive_part(mean_square - mean**2).alias("variance")
        )

    baseline = struct(*[compute_moments(name).alias(name) for name in MEASURES])
    return daily_sums.select("blockchain", "day", baseline.alias("usual"))


def _positive_z_score(measure: str) -> Column:
    """Return a measure's z-score against the wallet's baseline, floored at 0."""
    history_window = preceding_rows_window(WALLET_KEY)
    log_value = log1p(measure)
    num_days = count("*").over(history_window)

    def smooth(wallet_stat: Column, moment: str) -> Column:
        total = num_days * zeroifnull(wallet_stat) + _PRIOR_DAYS * col(
            f"usual.{measure}.{moment}"
        )
        return total / (num_days + _PRIOR_DAYS)

    mean = smooth(avg(log_value).over(history_window), "mean")
    stddev = sqrt(smooth(var_pop(log_value).over(history_window), "variance"))
    return positive_part((log_value - mean) / greatest(stddev, lit(_MIN_STDDEV)))
