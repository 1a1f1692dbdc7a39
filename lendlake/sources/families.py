"""Decoded event types and filtering by contract family.

Some families also decode contracts that belong to another family, which would double-count rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lendlake.settings import Settings

DEPOSIT_EVENTS = ["mint", "mint_behalf"]
SHARE_EVENTS = [*DEPOSIT_EVENTS, "redeem"]
DEBT_EVENTS = ["borrow", "repay"]


def is_family_mismatch(settings: Settings) -> Column:
    """Return a predicate for rows whose contract does not belong to the family that decoded them."""
    is_mismatch = lit(False)
    for family, contracts in settings.family_contracts.items():
        is_mismatch |= (col("source_family") == family) & ~col("contract_address").isin(
            [*contracts]
        )
    return is_mismatch


def drop_family_mismatches(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop events or calls decoded by the wrong contract family."""
    return df.filter(~is_family_mismatch(settings))
