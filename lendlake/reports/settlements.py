"""Debt repaid and collateral seized in each liquidation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when, zeroifnull

from lendlake.functions.amounts import safe_ratio
from lendlake.keys import MARKET_DAY_KEY

_LIQUIDATION_KEYS = ["blockchain", "evt_tx_hash", "borrower"]


def build_liquidation_settlements(
    liquidations: DataFrame, share_transfers: DataFrame, market_info: DataFrame
) -> DataFrame:
    """Match repaid debt to seized shares per transaction and borrower.

    The largest seizure determines the liquidator and collateral market. The seized value and the fee
    expected from the market parameters are null unless every seizure can be valued.
    """
    repayments = (
        liquidations.distinct()
        .groupBy(*_LIQUIDATION_KEYS)
        .agg(
            F.min("evt_block_date").alias("day"),
            F.sum("repay_amount_usd").alias("repaid_usd"),
            F.sum("liquidation_protocol_fee_usd").alias("reported_fee_usd"),
        )
    )
    seized_usd = col("amount").cast("double") * col("exchange_rate") * col("price")
    fee_usd = try_divide(
        seized_usd * col("liquidation_seize_share"), "liquidation_mantissa"
    )
    seizures = (
        share_transfers.withColumnsRenamed(
            {"tx_hash": "evt_tx_hash", "from_address": "borrower"}
        )
        .join(repayments, _LIQUIDATION_KEYS)
        .select(
            *_LIQUIDATION_KEYS,
            "day",
            "amount",
            "evt_index",
            "to_address",
            "vtoken_address",
        )
        .distinct()
        .join(market_info, MARKET_DAY_KEY, "left")
        .groupBy(*_LIQUIDATION_KEYS)
        .agg(
            count("*").alias("seizures"),
            F.max(struct("amount", "evt_index", "to_address", "vtoken_address")).alias(
                "largest"
            ),
            _sum_if_no_nulls(seized_usd).alias("seized_usd"),
            _sum_if_no_nulls(fee_usd).alias("expected_fee_usd"),
        )
    )
    return repayments.join(seizures, _LIQUIDATION_KEYS, "left").select(
        *repayments.columns,
        zeroifnull("seizures").alias("seizure_count"),
        col("largest.to_address").alias("liquidator"),
        col("largest.vtoken_address").alias("collateral_address"),
        "seized_usd",
        "expected_fee_usd",
        safe_ratio(col("seized_usd"), col("repaid_usd")).alias("realized_incentive"),
    )


def _sum_if_no_nulls(value: Column) -> Column:
    return when(count(value) == count("*"), F.sum(value))
