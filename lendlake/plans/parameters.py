"""Daily histories of exchange rates and governance parameters.

These functions expect out-of-scope rows to have been filtered from their inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import (
    MANTISSA_DECIMALS,
    round_half_away,
    scale_down,
    overflow_safe_mean,
)
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY
from lendlake.operators.rows import get_latest_per_key
from lendlake.operators.timelines import (
    asof_join,
    day_ordered_window,
    interval_contains,
    resolve_overlaps,
    with_next_update,
)
from lendlake.settings import Settings

_POOL_KEYS = ["blockchain", "comptroller"]


def build_exchange_rate_history(rate_calls: DataFrame) -> DataFrame:
    """Compute the mean raw exchange rate per market and day from successful calls."""
    daily = (
        rate_calls.filter("call_success")
        .withColumnsRenamed(
            {"contract_address": "vtoken_address", "call_block_date": "day"}
        )
        .groupBy(*MARKET_DAY_KEY)
        .agg(overflow_safe_mean(col("output_0")).alias("exchange_rate_raw"))
    )
    return with_next_update(daily, MARKET_KEY)


def build_reserve_factor_history(parameter_events: DataFrame) -> DataFrame:
    """Average reserve factor updates (the protocol's share of interest) per market and day."""
    daily = (
        _get_market_events(parameter_events, "reserve_factor")
        .groupBy(*MARKET_DAY_KEY)
        .agg(_mean_fraction().alias("reserve_factor"))
    )
    return with_next_update(daily, MARKET_KEY)


def build_seize_share_history(
    parameter_events: DataFrame, settings: Settings
) -> DataFrame:
    """Track the protocol's share of seized collateral, which only multichain markets emit.

    An update can arrive as a reset to zero followed by the new value, so the daily maximum is used.
    """
    daily = (
        _get_market_events(parameter_events, "seize_share")
        .filter(col("source_family") == settings.multichain_family)
        .groupBy(*MARKET_DAY_KEY)
        .agg(scale_down(F.max("new_mantissa"), MANTISSA_DECIMALS).alias("seize_share"))
    )
    return with_next_update(daily, MARKET_KEY)


def build_comptroller_history(parameter_events: DataFrame) -> DataFrame:
    """Track each market's comptroller, the contract that stores its pool parameters.

    Only the latest event per market and source family is used.
    """
    order_by = ["evt_block_time", "evt_index", "new_comptroller"]
    events = _get_market_events(parameter_events, "comptroller")
    latest_per_family = get_latest_per_key(
        events, [*MARKET_KEY, "source_family"], [*order_by, "day"]
    )
    daily = get_latest_per_key(latest_per_family, MARKET_DAY_KEY, order_by)
    return with_next_update(
        daily.select(*MARKET_DAY_KEY, col("new_comptroller").alias("comptroller")),
        MARKET_KEY,
    )


def build_liquidation_incentive_history(
    parameter_events: DataFrame, settings: Settings
) -> DataFrame:
    """Build the history of market-level and pool-wide liquidation incentives, excluding e-mode.

    A market-level incentive is valid until that market's next update. A pool-wide incentive (null
    `vtoken_address`) ends at the pool's next update of either kind, even one on the same day.
    """
    # Home chain pools have their own source families, which the multichain family duplicates.
    is_duplicate = (col("source_family") == settings.multichain_family) & (
        col("blockchain") == settings.home_chain
    )
    scope_keys = [*_POOL_KEYS, "vtoken_address"]
    daily = (
        parameter_events.filter((col("event_name") == "incentive") & ~is_duplicate)
        .filter(zeroifnull("pool_id") == 0)
        .withColumnsRenamed(
            {"contract_address": "comptroller", "evt_block_date": "day"}
        )
        .groupBy(*scope_keys, "day", "source_family")
        .agg(_mean_fraction().alias("family_mean"))
        .groupBy(*scope_keys, "day")
        .agg(avg("family_mean").alias("liquidation_mantissa"))
    )
    pool_window = Window.partitionBy(*_POOL_KEYS).orderBy(
        "day", asc_nulls_first("vtoken_address")
    )
    pool_end_day = when(col("vtoken_address").isNull(), lead("day").over(pool_window))
    return daily.withColumn(
        "next_update_day",
        pool_end_day.otherwise(lead("day").over(day_ordered_window(scope_keys))),
    )


def with_liquidation_terms(
    market_days: DataFrame,
    parameter_events: DataFrame,
    settings: Settings,
    **extra_timelines: DataFrame,
) -> DataFrame:
    """Add the effective `comptroller`, `liquidation_mantissa` and `liquidation_seize_share`.

    In the home core pool, a market-level incentive overrides the pool-wide one. The seize share
    defaults to half of the liquidation bonus if the market has not emitted one. Any
    `extra_timelines` are keyed by market and included in the same as-of join.
    """
    incentives = build_liquidation_incentive_history(parameter_events, settings)
    joined = asof_join(
        market_days,
        MARKET_KEY,
        governed_by=build_comptroller_history(parameter_events),
        announced=build_seize_share_history(parameter_events, settings),
        own=_build_market_incentive_history(incentives),
        **extra_timelines,
    )
    pool_incentives = incentives.filter(col("vtoken_address").isNull()).select(
        struct(*_POOL_KEYS, "day", "next_update_day", "liquidation_mantissa").alias(
            "pool_wide"
        )
    )
    join_condition = (
        (col("blockchain") == col("pool_wide.blockchain"))
        & (col("governed_by.comptroller") == col("pool_wide.comptroller"))
        & interval_contains(
            col("pool_wide.day"), col("pool_wide.next_update_day"), col("day")
        )
    )
    incentive = coalesce(
        when(col("in_home_core_pool"), col("own.value.liquidation_mantissa")),
        "pool_wide.liquidation_mantissa",
    )
    default_seize_share = round_half_away((incentive - 1) / 2, 6)
    seize_share = coalesce("announced.seize_share", default_seize_share, lit(0.0))
    return joined.join(pool_incentives, join_condition, "left").select(
        *market_days.columns,
        *extra_timelines,
        "governed_by.comptroller",
        incentive.alias("liquidation_mantissa"),
        seize_share.alias("liquidation_seize_share"),
    )


def _build_market_incentive_history(incentives: DataFrame) -> DataFrame:
    """Resolve market-level incentives across comptrollers by latest day, then highest value."""
    intervals = incentives.dropna(
        subset=["vtoken_address", "liquidation_mantissa"]
    ).select(
        *MARKET_KEY,
        col("day").alias("start"),
        col("next_update_day").alias("end"),
        struct("day", "liquidation_mantissa").alias("value"),
    )
    return resolve_overlaps(intervals, MARKET_KEY)


def _get_market_events(parameter_events: DataFrame, event_name: str) -> DataFrame:
    return parameter_events.filter(col("event_name") == event_name).withColumns(
        {"vtoken_address": col("contract_address"), "day": col("evt_block_date")}
    )


def _mean_fraction() -> Column:
    return scale_down(overflow_safe_mean(col("new_mantissa")), MANTISSA_DECIMALS)
