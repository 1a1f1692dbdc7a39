import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from lendlake.functions import amounts, binary, times
from tests.build import make_df, collect_sorted_rows

MAX_DECIMAL_38 = 10**38 - 1


def test_uint256_decoding_matches_python_integers(spark):
    rng = random.Random(0)
    numbers = [
        0,
        2**63,
        2**64 - 1,
        2**64,
        MAX_DECIMAL_38,
        10**38,
        2**128,
        2**255,
        2**256 - 1,
    ]
    numbers += [rng.getrandbits(bits) for bits in range(1, 257)]
    words_df = make_df(
        spark, "word binary", [(number.to_bytes(32, "big"),) for number in numbers]
    )
    word = col("word")
    decoded_df = words_df.select(
        word, binary.word_to_decimal(word), binary.word_to_double(word)
    )
    for raw, exact, approximate in decoded_df.collect():
        number = int.from_bytes(raw, "big")
        assert exact == (number if number <= MAX_DECIMAL_38 else None)
        assert approximate == pytest.approx(number, rel=1e-15)


def test_hex_text_is_normalised_to_lower_case(spark):
    df = make_df(spark, "text string", [("0x00AbCf",), (None,)])
    normalised_df = df.select(binary.to_hex(binary.from_hex(col("text"))).alias("text"))
    assert collect_sorted_rows(normalised_df) == [(None,), ("0x00abcf",)]


def test_share_arithmetic_preserves_precision(spark):
    raw = col("raw")
    shares = amounts.to_whole_shares(raw)
    row = (
        make_df(spark, "raw decimal(38,0)", [(10**36 + 1,)])
        .select(
            amounts.to_raw_shares(shares),
            amounts.apply_sign(raw, lit(False)),
            amounts.share_difference(shares, lit(Decimal("0.00000002"))),
        )
        .first()
    )
    assert tuple(row) == (10**36 + 1, -(10**36) - 1, Decimal("9" * 28 + ".99999999"))


def test_sum_and_mean_avoid_decimal_overflow(spark):
    df = make_df(
        spark,
        "key int, raw decimal(38,0)",
        [(1, MAX_DECIMAL_38)] * 5 + [(1, None), (2, None)],
    )
    raw = col("raw")
    totals_df = df.groupBy("key").agg(
        amounts.overflow_safe_sum(raw).alias("sum"),
        amounts.overflow_safe_mean(raw).alias("mean"),
    )
    assert collect_sorted_rows(totals_df) == [
        (1, pytest.approx(5e38), pytest.approx(1e38)),
        (2, None, None),
    ]


def test_rounds_half_away_from_zero(spark):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        0.375: 0.38,
        0.124: 0.12,
        -0.001: 0.0,
        1e30: 1e30,
    }
    df = make_df(spark, "value double", [(value,) for value in cases])
    rounded_df = df.select("value", amounts.round_half_away(col("value"), 2))
    assert dict(rounded_df.collect()) == cases


def test_time_arithmetic_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    # This timestamp falls in a daylight saving time gap in the session time zone.
    timestamp = times.timestamp_ntz_lit(datetime(2023, 3, 12, 2, 30, 45, 500_000))
    minute = times.floor_time(timestamp, times.MINUTE)
    durations = times.floor_seconds(timestamp - minute), times.floor_seconds(
        minute - timestamp
    )
    row = session.range(1).select(minute, *durations).first()
    assert tuple(row) == (datetime(2023, 3, 12, 2, 30), 45, -46)
