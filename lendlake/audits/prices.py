"""Checks for missing prices and price outliers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
)

from lendlake.functions.times import DAY, MICROSECOND, time_bucket
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, TOKEN_KEY
from lendlake.operators.rows import union_by_name
from lendlake.operators.timelines import day_ordered_window, explode_days
from lendlake.plans.actions import event_day
from lendlake.storage.scratch import materialize


def find_coverage_gaps(
    markets: DataFrame, market_prices: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """Find date ranges in which a deployed market has no price and count the affected actions."""
    # Gaps and islands: day minus row number is constant across consecutive days.
    gap_id = date_sub("day", row_number().over(day_ordered_window(MARKET_KEY)))
    unpriced_days = materialize(
        markets.select(
            *MARKET_KEY, explode_days(col("deployment_date"), lit(as_of)).alias("day")
        )
        .join(
            market_prices.filter(col("price").isNotNull()), MARKET_DAY_KEY, "left_anti"
        )
        .withColumn("run", gap_id),
        "unpriced-days",
    )
    affected_actions = actions.select(*MARKET_KEY, event_day(), "user").join(
        unpriced_days, MARKET_DAY_KEY
    )
    return (
        union_by_name([unpriced_days, affected_actions])
        .groupBy(*MARKET_KEY, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (datediff(F.max("day"), F.min("day")) + 1).alias("gap_days"),
            count("user").alias("actions"),
            count_distinct("user").alias("users"),
        )
        .drop("run")
    )


def find_price_spikes(
    ticks: DataFrame,
    radius: timedelta = timedelta(minutes=10),
    factor: float = 5.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find minute prices over `factor` times above or below the median of others within `radius`.

    The window is partitioned by token and day. Prices near midnight are replicated into the
    adjacent day's partition so that neighbours across the boundary are included.
    """
    time, price = col("price_time"), col("price")
    day_buckets = sequence(
        *(time_bucket(time + lit(sign * radius), DAY) for sign in (-1, 1))
    )
    window = Window.partitionBy(*TOKEN_KEY, "sorted_with").orderBy("micros")
    radius_micros = radius // MICROSECOND
    neighbour_prices = concat(
        collect_list(price).over(window.rangeBetween(-radius_micros, -1)),
        collect_list(price).over(window.rangeBetween(1, radius_micros)),
    )
    median = col("median_price")
    return (
        ticks.withColumn("micros", time_bucket(time, MICROSECOND))
        .withColumn("sorted_with", explode(day_buckets))
        .withColumn("nearby", sort_array(neighbour_prices))
        .filter(col("sorted_with") == time_bucket(time, DAY))
        .select(
            *TOKEN_KEY,
            time,
            price,
            _median_of_sorted(col("nearby")).alias("median_price"),
            F.size("nearby").cast("long").alias("neighbours"),
        )
        .filter(col("neighbours") >= min_neighbours)
        .filter((price > median * factor) | (price < median / factor))
    )


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
