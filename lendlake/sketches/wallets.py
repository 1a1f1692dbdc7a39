"""Approximate distinct wallet counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from lendlake.keys import MARKET_KEY
from lendlake.operators.ordered import ordered_scan
from lendlake.plans.actions import event_day
from lendlake.storage.scratch import materialize

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# 2^13 hashes: about 64 KB per sketch and a standard error of 1.1% of the union.
_THETA_PRECISION = 13


def build_daily_wallet_sketches(actions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of active wallets per blockchain and day."""
    sketch = hll_sketch_agg("user", _HLL_PRECISION)
    return actions.groupBy("blockchain", event_day()).agg(sketch.alias("sketch"))


def estimate_active_wallets(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active wallets per blockchain; null means all blockchains."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    group_keys = ["blockchain", "period", "period_start"]
    return (
        daily_sketches.select("blockchain", "sketch", inline(array(*periods)))
        .groupingSets([group_keys, group_keys[1:]], *group_keys)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_market_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the wallet intersection and union sizes for each pair of markets.

    Each market is aggregated into one theta sketch before the self-join. After the first pass,
    the cost is one sketch comparison per output row, regardless of the number of wallets.
    """
    sketch = theta_sketch_agg("user", _THETA_PRECISION).alias("sketch")
    numbered_sketches = ordered_scan(
        materialize(actions.groupBy(*MARKET_KEY).agg(sketch), "market-sketches"),
        keys=[],
        chunk=col("blockchain"),
        order=["vtoken_address"],
        running={"number": lit(1)},
    )
    sketches_a, sketches_b = (
        numbered_sketches.toDF(*[f"{c}_{side}" for c in numbered_sketches.columns])
        for side in "ab"
    )
    preceding_numbers = explode(sequence(lit(0), col("number_b") - 1))
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _THETA_PRECISION)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        sketches_b.withColumn("number_a", preceding_numbers)
        .join(sketches_a, "number_a")
        .select(
            *[f"{name}_{side}" for side in "ab" for name in MARKET_KEY],
            least(intersection_size, union_size).alias("approx_shared"),
            union_size.alias("approx_union"),
        )
    )
