"""Reports on market size, rates, revenue and flows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    grouping,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from lendlake.functions.amounts import (
    is_finite,
    safe_ratio,
    share_difference,
    apply_sign,
    sum_if,
    sum_or_zero,
)
from lendlake.functions.times import DAY, HOUR, time_bucket
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY
from lendlake.operators.ordered import ordered_scan
from lendlake.operators.rows import get_top_n_per_key
from lendlake.operators.timelines import (
    asof_join,
    day_ordered_window,
    trailing_days_window,
    explode_days,
)
from lendlake.plans.actions import event_day
from lendlake.storage.scratch import materialize

_DAYS_PER_YEAR = 365
_MIN_FACTOR_CHANGE = 1e-9
_MIN_RATE_CHANGE = 1e-12


def protocol_daily_totals(market_stats: DataFrame) -> DataFrame:
    """Aggregate daily totals at the pool, blockchain and protocol levels in a single pass."""
    measures = ["usd_supply", "usd_borrows", "reserve_revenue", "liquidation_revenue"]
    grouping_sets = [["day", "blockchain", "pool"], ["day", "blockchain"], ["day"]]
    level = (
        when(grouping("blockchain") == 1, "protocol")
        .when(grouping("pool") == 1, "chain")
        .otherwise("pool")
    )
    return (
        market_stats.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            count("*").alias("market_count"),
            *[sum_or_zero(name).alias(name) for name in measures],
        )
        .select("day", "level", "blockchain", "pool", "market_count", *measures)
        .withColumn("utilization", safe_ratio(col("usd_borrows"), col("usd_supply")))
    )


def compute_market_rates(
    market_stats: DataFrame, market_info: DataFrame, daily_accruals: DataFrame
) -> DataFrame:
    """Compute utilization and APRs per market and day, as fractions.

    The trailing 7-day APR includes accruals from days that are missing from `market_stats`.
    """
    window_7d = trailing_days_window(MARKET_KEY, 6)
    interest = col("interest_raw")
    debt = col("borrows_raw")
    utilization = safe_ratio(col("token_borrows"), col("token_supply"))
    borrow_apr = safe_ratio(_DAYS_PER_YEAR * interest, debt)
    apr_7d = safe_ratio(
        _DAYS_PER_YEAR * F.sum(interest).over(window_7d), F.sum(debt).over(window_7d)
    )
    return (
        market_stats.withColumn("reported", lit(True))
        .join(
            market_info.select(*MARKET_DAY_KEY, "reserve_factor"),
            MARKET_DAY_KEY,
            "left",
        )
        .join(daily_accruals, MARKET_DAY_KEY, "full")
        .withColumn("borrow_apr_7d", apr_7d)
        .filter("reported")
        .select(
            *MARKET_DAY_KEY,
            utilization.alias("utilization"),
            borrow_apr.alias("borrow_apr"),
            (borrow_apr * utilization * (1 - col("reserve_factor"))).alias(
                "supply_apr"
            ),
            "borrow_apr_7d",
        )
    )


def fit_rate_curves(
    rates: DataFrame, min_days: int = 10, min_range: float = 0.0001
) -> DataFrame:
    """Fit a linear regression of borrow APR on utilization per market, and compute its RMSE.

    The fit is null for markets with too few days or too narrow a utilization range.
    """
    rate = col("borrow_apr")
    utilization = col("utilization")
    market_window = Window.partitionBy(*MARKET_KEY)
    coefficients = {
        "base_rate": regr_intercept(rate, utilization).over(market_window),
        "slope": regr_slope(rate, utilization).over(market_window),
    }
    residual = rate - col("base_rate") - col("slope") * utilization
    has_enough_data = (count("*") >= min_days) & (
        F.max(utilization) - F.min(utilization) >= min_range
    )
    return (
        rates.filter(rate.isNotNull() & utilization.between(0, 1))
        .withColumns(coefficients)
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("observations"),
            *[when(has_enough_data, F.max(name)).alias(name) for name in coefficients],
            when(has_enough_data, sqrt(avg(residual * residual))).alias("rmse"),
        )
    )


def attribute_supply_changes(
    market_info: DataFrame, share_supply: DataFrame
) -> DataFrame:
    """Decompose each market's USD supply change since its last valuation into flow, interest and price.

    Supply is shares * exchange rate * price. Changes are applied in the order price, rate, shares, so
    the components sum to the total. On a market's first day, all supply is attributed to flow.
    """
    rate = col("exchange_rate")
    price = col("price")
    shares = col("supply.vtoken_supply")
    priced_days = market_info.filter(is_finite(rate) & is_finite(price)).select(
        *MARKET_DAY_KEY, rate, price
    )
    state = struct("day", shares.alias("shares"), rate.alias("rate"), "price")
    prev = col("old")
    share_change = share_difference(shares, zeroifnull(prev.shares))
    rate_change = when(
        F.abs(rate - prev.rate)
        > _MIN_RATE_CHANGE * greatest(F.abs(rate), F.abs(prev.rate)),
        rate - prev.rate,
    )
    components = {
        "flow_usd": share_change * rate * price,
        "interest_usd": prev.shares * rate_change * price,
        "price_usd": prev.shares * prev.rate * (price - prev.price),
    }
    return (
        asof_join(priced_days, MARKET_KEY, supply=share_supply)
        .filter(shares.isNotNull())
        .withColumn("old", lag(state).over(day_ordered_window(MARKET_KEY)))
        .select(
            *MARKET_DAY_KEY,
            prev.day.alias("previous_day"),
            (shares * rate * price).alias("usd_supply"),
            *[
                zeroifnull(component).alias(name)
                for name, component in components.items()
            ],
        )
    )


def monthly_revenue(market_stats: DataFrame) -> DataFrame:
    """Compute each market's monthly revenue, share of protocol revenue and prior-month revenue."""
    total = col("total_revenue")
    protocol_total = F.sum(total).over(Window.partitionBy("month"))
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("month")
    is_consecutive_month = lag("month").over(market_window) == add_months("month", -1)
    return (
        market_stats.groupBy(*MARKET_KEY, trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("priced_days"),
            F.sum("reserve_revenue").alias("reserve_revenue"),
            F.sum("liquidation_revenue").alias("liquidation_revenue"),
        )
        .withColumn(
            "total_revenue", col("reserve_revenue") + col("liquidation_revenue")
        )
        .select(
            "*",
            try_divide(total, protocol_total).alias("revenue_share"),
            when(is_consecutive_month, lag(total).over(market_window)).alias(
                "previous_revenue"
            ),
        )
    )


def compute_peak_outflows(actions: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Find each market's sliding window with the largest net outflow (redeems minus supplies).

    Each amount is added at its event time and subtracted one window later. This turns the sliding
    sum into a running sum, which can be computed in parallel across tasks.
    """
    event_time = col("evt_block_time")
    is_redeem = col("action") == "redeem"
    flows = (
        actions.filter(col("action").isin("supply", "redeem"))
        .groupBy(*MARKET_KEY, event_time)
        .agg(F.sum(apply_sign(col("amount"), is_redeem)).alias("outflow"))
    )
    deltas = flows.withColumn("enters", explode(lit([False, True]))).withColumn(
        "window_end",
        when(col("enters"), event_time).otherwise(event_time + lit(window)),
    )
    window_totals = ordered_scan(
        deltas,
        MARKET_KEY,
        order=["window_end", "enters"],
        chunk=time_bucket(col("window_end"), HOUR),
        running={"net_outflow": apply_sign(col("outflow"), col("enters"))},
    ).filter("enters")
    top_windows = get_top_n_per_key(
        window_totals, MARKET_KEY, [desc("net_outflow"), "window_end"], 1
    )
    peaks = materialize(
        top_windows.select(*MARKET_KEY, "window_end", "net_outflow"), "peaks"
    )

    redeems = (
        actions.filter(is_redeem)
        .join(peaks, MARKET_KEY)
        .filter(
            (event_time > col("window_end") - lit(window))
            & (event_time <= col("window_end"))
        )
        .groupBy(*MARKET_KEY)
        .agg(
            F.sum("amount").alias("redeemed"), count_distinct("user").alias("redeemers")
        )
    )
    return peaks.join(redeems, MARKET_KEY, "left").fillna(0, ["redeemed", "redeemers"])


def compute_reserve_factor_impact(
    factor_history: DataFrame, actions: DataFrame, days: int = 7
) -> DataFrame:
    """Compare borrowing in the days before and after each reserve factor change, excluding that day."""
    changes = factor_history.select(
        *MARKET_DAY_KEY,
        lag("reserve_factor").over(day_ordered_window(MARKET_KEY)).alias("old_factor"),
        col("reserve_factor").alias("new_factor"),
    ).filter(F.abs(col("new_factor") - col("old_factor")) > _MIN_FACTOR_CHANGE)
    comparison_days = changes.select(
        *MARKET_DAY_KEY,
        explode_days(date_sub("day", days), date_add("day", days)).alias("borrowed_on"),
    )
    periods = {
        "before": col("borrowed_on") < col("day"),
        "after": col("borrowed_on") > col("day"),
    }
    per_borrower = (
        actions.filter(col("action") == "borrow")
        .withColumn("borrowed_on", event_day())
        .join(comparison_days, [*MARKET_KEY, "borrowed_on"])
        .groupBy(*MARKET_DAY_KEY, "user")
        .agg(
            *[
                sum_if(in_period, col("amount")).alias(period)
                for period, in_period in periods.items()
            ]
        )
    )
    totals = per_borrower.groupBy(*MARKET_DAY_KEY).agg(
        *[F.sum(period).alias(f"borrowed_{period}") for period in periods],
        *[count_if(col(period) > 0).alias(f"borrowers_{period}") for period in periods],
    )
    return changes.join(totals, MARKET_DAY_KEY, "left").fillna(0)
