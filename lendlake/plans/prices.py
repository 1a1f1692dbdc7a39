"""Daily and minute-level USD prices of the markets' underlying tokens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from lendlake.functions.amounts import is_finite
from lendlake.functions.times import MINUTE, floor_time, timestamp_ntz_lit
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY, TOKEN_KEY
from lendlake.operators.rows import union_by_name
from lendlake.settings import PriceSeries, Settings, SpikeRule

_SERIES_TYPE = "struct<feed:string,blockchain:string,name:string>"


def is_known_spike(settings: Settings) -> Column:
    """Return whether a price feed row violates any spike rule. The result is never null."""
    is_spike = lit(False)
    for rule in settings.spike_rules:
        is_spike |= _violates_spike_rule(rule)
    return coalesce(is_spike, lit(False))


def repair_spikes(prices_day: DataFrame, settings: Settings) -> DataFrame:
    """Replace known spikes in the main feed with the benchmark price at that time, or null."""
    repaired = prices_day
    for rule in settings.spike_rules:
        benchmark = (
            prices_day.filter(
                _daily_price_series() == _series_literal("main", rule.benchmark)
            )
            .groupBy("price_time")
            .agg(F.max("price").alias("benchmark"))
        )
        is_spike = (col("feed") == "main") & _violates_spike_rule(rule)
        repaired = (
            repaired.join(benchmark, "price_time", "left")
            .withColumn(
                "price", when(is_spike, col("benchmark")).otherwise(col("price"))
            )
            .drop("benchmark")
        )
    return repaired


def market_prices(
    markets: DataFrame, prices_day: DataFrame, settings: Settings
) -> DataFrame:
    """Select one price and its source per lending market and day, starting at deployment.

    Each market is exploded into its candidate price series so that a single equi-join covers all
    feeds. The highest-priority source with a price is used. Days that no series covers are omitted.
    """
    sources = _series_by_source(settings)
    candidates = [
        struct(lit(source).alias("source"), series.alias("series"))
        for source, series in sources.items()
    ]
    market_series = markets.select(
        *MARKET_KEY, "deployment_date", inline(array(*candidates))
    )

    # The extra feed's price for a day is provisional until the day is over.
    is_final = (col("feed") != "extra") | (
        col("price_time") < timestamp_ntz_lit(settings.as_of)
    )
    quotes = (
        repair_spikes(prices_day, settings)
        .filter(is_final)
        .select(
            _daily_price_series().alias("series"),
            to_date("price_time").alias("day"),
            "price",
        )
    )
    max_prices = [
        F.max(when(col("source") == s, col("price"))).alias(s) for s in sources
    ]
    price_source = coalesce(
        *[when(col(source).isNotNull(), source) for source in sources]
    )
    return (
        quotes.join(market_series, "series")
        .filter(col("day") >= col("deployment_date"))
        .groupBy(*MARKET_DAY_KEY)
        .agg(*max_prices)
        .select(
            *MARKET_DAY_KEY,
            coalesce(*sources).alias("price"),
            price_source.alias("price_source"),
        )
    )


def market_days(markets: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join markets to daily prices. A market with no prices gets one row with a null day."""
    return markets.join(prices.drop("price_source"), MARKET_KEY, "left")


def with_minute_price(
    events: DataFrame,
    prices_minute: DataFrame,
    priced_days: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add `minute_price`, the market's price in the minute of each event's `evt_block_time`.

    It is null if that exact minute has no valid price or the market has no row for the day. The
    feed is filtered to underlying tokens before the union with the events. The union is
    range-partitioned by time, so the result can be written by day without another shuffle.
    """
    underlying_tokens = priced_days.select(
        *MARKET_DAY_KEY, col("underlying_token_address").alias("contract_address")
    )
    quotes = (
        prices_minute.filter(col("price").isNotNull() & ~is_known_spike(settings))
        .withColumn("day", to_date("price_time"))
        .join(underlying_tokens, [*TOKEN_KEY, "day"])
        .selectExpr(*MARKET_KEY, "price_time AS minute", "price AS _quote")
    )
    events_with_minute = events.withColumn(
        "minute", floor_time(col("evt_block_time"), MINUTE)
    )
    return (
        union_by_name([events_with_minute, quotes])
        .repartitionByRange("minute")
        .withColumn(
            "minute_price",
            F.max("_quote").over(Window.partitionBy("minute", *MARKET_KEY)),
        )
        .filter(isnull("_quote"))
        .drop("minute", "_quote")
    )


def get_valid_minute_prices(prices_minute: DataFrame) -> DataFrame:
    """Return deduplicated finite, positive minute prices per token. Spikes are not removed."""
    is_valid = is_finite(col("price")) & (col("price") > 0)
    return (
        prices_minute.filter(is_valid)
        .select(*TOKEN_KEY, "price_time", "price")
        .distinct()
    )


def _violates_spike_rule(rule: SpikeRule) -> Column:
    matches_token = (col("blockchain") == rule.blockchain) & (
        col("symbol") == rule.symbol
    )
    return matches_token & (col("price") > rule.above)


def _series_by_source(settings: Settings) -> dict[str, Column]:
    """Map each price source, in priority order, to a market's series key, or null if none."""
    address = col("underlying_token_address")
    is_trusted = ~address.isin([*settings.mispriced_extra_tokens])
    return {
        "native": _build_series_struct(lit("main"), col("blockchain"), address),
        "proxy": _proxy_series("main", settings.price_proxies),
        "extra": when(
            is_trusted, _build_series_struct(lit("extra"), lit(None), address)
        ),
        "last_resort": _proxy_series("last_resort", settings.last_resort_prices),
    }


def _daily_price_series() -> Column:
    """Build the series key for a daily price row. Each feed identifies tokens differently."""
    feed, chain = col("feed"), col("blockchain")
    keyed_by_address = (feed == "extra") | ((feed == "main") & chain.isNotNull())
    name = when(keyed_by_address, col("contract_address")).otherwise(col("symbol"))
    return _build_series_struct(feed, when(feed != "extra", chain), name)


def _proxy_series(feed: str, series_by_symbol: Mapping[str, PriceSeries]) -> Column:
    matches = [
        when(col("underlying_token") == symbol, _series_literal(feed, series))
        for symbol, series in series_by_symbol.items()
    ]
    return coalesce(*matches, lit(None).cast(_SERIES_TYPE))


def _series_literal(feed: str, series: PriceSeries) -> Column:
    return _build_series_struct(lit(feed), lit(series.blockchain), lit(series.name))


def _build_series_struct(feed: Column, blockchain: Column, name: Column) -> Column:
    return struct(feed, blockchain, name).cast(_SERIES_TYPE)
