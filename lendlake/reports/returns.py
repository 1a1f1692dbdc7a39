"""Reports on supplier holding periods, earnings and returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    sequence,
    signum,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import (
    positive_part,
    scale_exchange_rate,
    share_difference,
    apply_sign,
    sum_or_zero,
)
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, POSITION_KEY
from lendlake.operators.timelines import explode_days, so_far
from lendlake.plans.actions import TRANSFER_IN, daily_share_flows, event_day
from lendlake.storage.scratch import materialize

# Enough iterations for any root to converge to double precision.
_BISECTION_STEPS = 60


def compute_share_holding_periods(legs: DataFrame) -> DataFrame:
    """Match daily net disposals to earlier net acquisitions in FIFO order.

    Cumulative acquired and disposed shares are treated as offsets on one axis. Each interval between
    adjacent offsets belongs to the earliest lot and disposal that cover it, so no join is needed.
    """
    net_flow = col("net_shares")
    running_window = so_far(POSITION_KEY)
    totals = (
        daily_share_flows(legs)
        .filter(net_flow != 0)
        .withColumn("acquired", F.sum(positive_part(net_flow)).over(running_window))
        .withColumn("balance", F.sum(net_flow).over(running_window))
    )
    # Add back disposals in excess of holdings, given by the most negative running balance so far.
    held = share_difference(
        col("balance"), least(F.min("balance").over(running_window), lit(0))
    )
    disposed = share_difference(col("acquired"), held)
    offsets = totals.withColumn(
        "reach", when(net_flow > 0, col("acquired")).otherwise(disposed)
    )

    offset_window = Window.partitionBy(*POSITION_KEY).orderBy(desc("reach"))
    interval_shares = share_difference(
        col("reach"), zeroifnull(lead("reach").over(offset_window))
    )
    return (
        offsets.select(
            *POSITION_KEY,
            F.min(when(net_flow > 0, col("day")))
            .over(offset_window)
            .alias("acquired_day"),
            F.min(when(net_flow < 0, col("day")))
            .over(offset_window)
            .alias("disposed_day"),
            interval_shares.alias("shares"),
        )
        .filter(col("shares") > 0)
        .withColumn("days_held", datediff("disposed_day", "acquired_day"))
    )


def compute_supplier_earnings(
    legs: DataFrame, rate_history: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute the tokens each position earned from exchange rate growth since each daily net flow."""
    rate = scale_exchange_rate(
        col("exchange_rate_raw"), col("underlying_token_decimals")
    )
    scaled_rates = rate_history.join(markets, MARKET_KEY).withColumn("rate", rate)
    rates = materialize(
        scaled_rates.select(*MARKET_DAY_KEY, "next_update_day", "rate"), "rates"
    )
    historical_rates = rates.select(
        *MARKET_KEY,
        explode_days(col("day"), date_sub("next_update_day", 1)).alias("day"),
        "rate",
    )
    latest_rates = rates.filter(col("next_update_day").isNull()).select(
        *MARKET_KEY, struct("day", "rate").alias("final")
    )
    net_flow = col("net_shares")
    rate_at_flow = coalesce(
        "rate", when(col("day") >= col("final.day"), col("final.rate"))
    )
    rate_change = col("final.rate") - rate_at_flow
    return (
        daily_share_flows(legs)
        .join(historical_rates, MARKET_DAY_KEY, "left")
        .join(latest_rates, MARKET_KEY, "left")
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(net_flow).alias("share_balance"),
            sum_or_zero(net_flow * rate_change).alias("earned_tokens"),
            count_if((net_flow != 0) & rate_change.isNull()).alias("unrated_days"),
        )
    )


def compute_money_weighted_return(
    legs: DataFrame, market_info: DataFrame, as_of: date
) -> DataFrame:
    """Compute each position's daily USD growth factor (1 + IRR), assuming it is sold on `as_of`.

    The factor is null unless every cash flow can be valued and the flows change sign exactly once,
    which guarantees a unique root. A position's flows, at most one per day, are solved as one array.
    """
    cash, day = col("cash"), unix_date("day")
    directions = {"paid": cash < 0, "received": cash > 0}
    summary = (
        _build_cash_flows(legs, market_info, as_of)
        .groupBy(*POSITION_KEY)
        .agg(
            count_if(col("net_shares") != 0).alias("flow_days"),
            collect_list(when(cash != 0, struct(day.alias("day"), cash))).alias(
                "flows"
            ),
            *[
                F.min(when(cond, day)).alias(f"first_{name}")
                for name, cond in directions.items()
            ],
            *[
                F.max(when(cond, day)).alias(f"last_{name}")
                for name, cond in directions.items()
            ],
            *[
                F.sum(when(cond, F.abs(cash))).alias(name)
                for name, cond in directions.items()
            ],
        )
    )
    pays_first = col("last_paid") < col("first_received")
    receives_first = col("last_received") < col("first_paid")
    is_solvable = (size("flows") == col("flow_days")) & (pays_first | receives_first)
    # Inflows and outflows are at least a day apart, so the ratio of their sums bounds the daily growth.
    bound = apply_sign(F.abs(log(col("received") / col("paid"))), pays_first)
    growth = _solve_growth_factor(
        col("flows"), greatest("first_paid", "first_received"), bound
    )
    return summary.select(
        *POSITION_KEY, "flow_days", when(is_solvable, growth).alias("daily_growth")
    )


def _build_cash_flows(
    legs: DataFrame, market_info: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily net shares and USD `cash` per position, reversing all legs on `as_of` to close it."""
    is_reversal = col("undone")
    share_change = apply_sign(
        col("amount_vtoken"), (col("action") == TRANSFER_IN) != is_reversal
    )
    rate = col("exchange_rate")
    price = col("price")
    cash = -col("net_shares").cast("double") * rate * price
    return (
        legs.select("*", event_day(), explode(lit([False, True])).alias("undone"))
        .filter(col("day") <= as_of)
        .groupBy(
            *POSITION_KEY, when(is_reversal, as_of).otherwise(col("day")).alias("day")
        )
        .agg(F.sum(share_change).alias("net_shares"))
        .join(market_info, MARKET_DAY_KEY, "left")
        .withColumn("cash", when((rate > 0) & (price > 0), cash))
    )


def _solve_growth_factor(
    flows: Column, sign_change_day: Column, bound: Column
) -> Column:
    """Use bisection to find the growth factor at which the flows' net present value (NPV) is 0.

    NPV is evaluated on `sign_change_day`, where it is monotonic in the growth factor. `|bound|` limits
    the magnitude of the root's logarithm, and `bound` is positive if NPV decreases as growth increases.
    """

    def compute_npv(log_growth: Column) -> Column:
        def add_discounted_flow(acc: Column, flow: Column) -> Column:
            return acc + flow["cash"] * exp(
                log_growth * (sign_change_day - flow["day"])
            )

        return aggregate(flows, lit(0.0), add_discounted_flow)

    def refine_estimate(log_growth: Column, step: Column) -> Column:
        return log_growth + signum(compute_npv(log_growth)) * bound * F.pow(0.5, step)

    return exp(
        aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), refine_estimate)
    )
