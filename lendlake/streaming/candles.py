"""Hourly open, high, low and close (OHLC) prices from the minute price stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    size,
    struct,
    to_date,
)

from lendlake.functions.amounts import is_finite
from lendlake.functions.times import HOUR, floor_time
from lendlake.keys import TOKEN_KEY
from lendlake.plans.prices import is_known_spike
from lendlake.sources.inputs import Inputs
from lendlake.streaming.base import LiveJob

_CANDLE_KEYS = [*TOKEN_KEY, "hour_start"]


class PriceCandles(LiveJob):
    """Maintains one OHLC candle per token and hour.

    Each input row starts as a single-price candle. A candle stores its set of minutes (at most 60)
    instead of a count, so merging is idempotent and no deduplication state is needed.
    """

    def select(self, streams: Inputs) -> DataFrame:
        price_time = col("price_time")
        price = col("price")
        return (
            streams["prices_minute"]
            .filter(is_finite(price) & ~is_known_spike(self.settings))
            .select(
                *TOKEN_KEY,
                floor_time(price_time, HOUR).alias("hour_start"),
                to_date(price_time).alias("day"),
                struct(price_time, price).alias("open"),
                price.alias("high_price"),
                price.alias("low_price"),
                struct(price_time, price).alias("close"),
                array(price_time).alias("minutes"),
            )
        )

    def store(self, batch_df: DataFrame, change: str) -> None:
        self.table("candles").merge(batch_df, _merge_candles)

    def read(self) -> DataFrame:
        candles = self.table("candles").read()
        return candles.select(
            *_CANDLE_KEYS,
            col("open.price").alias("open_price"),
            "high_price",
            "low_price",
            col("close.price").alias("close_price"),
            size("minutes").cast("long").alias("price_count"),
        )


def _merge_candles(stored: DataFrame, added: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added)
        .groupBy(*_CANDLE_KEYS, "day")
        .agg(
            F.min("open").alias("open"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max("close").alias("close"),
            array_distinct(flatten(collect_list("minutes"))).alias("minutes"),
        )
    )
