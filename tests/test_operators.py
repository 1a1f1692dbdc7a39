"""Test the generic operators against brute-force results on random data with many keys."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, spark_partition_id, zeroifnull

from lendlake.operators import timelines
from lendlake.operators.lookups import interval_lookup, lookup_join
from lendlake.operators.ordered import ordered_scan
from lendlake.operators.rows import get_latest_per_key
from lendlake.operators.sessions import sessionize
from tests.build import at, day, make_df, collect_sorted_rows
from tests.shuffles import count_shuffled_rows


@pytest.fixture
def draw():
    return random.Random(7)


def make_random_timeline(rng):
    return [
        (key, day(day_num), rng.choice([None, 1, 2]))
        for key in range(40)
        for day_num in rng.sample(range(1, 13), rng.randrange(7))
    ]


def make_random_intervals(rng, keys, most, span):
    return [
        (key, rng.choice([None, *span]), rng.choice([None, *span]), rng.randrange(1000))
        for key in range(keys)
        for _ in range(rng.randrange(most))
    ]


def expected_covering_value(intervals, key, point):
    covering_values = [
        value
        for interval_key, start, end, value in intervals
        if interval_key == key
        and start is not None
        and start <= point
        and (end is None or point < end)
    ]
    return max(covering_values, default=None)


def test_asof_join_forward_fills_whole_rows_including_nulls(spark, draw):
    spine = make_random_timeline(draw) + [(3, None, 1), (99, None, 1)]
    changes = make_random_timeline(draw)

    def get_state_as_of(key, as_of):
        candidates = [
            row for row in changes if row[0] == key and as_of and row[1] <= as_of
        ]
        return (
            max(candidates, key=lambda row: row[1])[1:] if candidates else (None, None)
        )

    joined_df = timelines.asof_join(
        make_df(spark, "key int, day date, own int", spine),
        ["key"],
        state=make_df(spark, "key int, day date, value int", changes),
    ).select("key", "day", "own", "state.day", "state.value")
    actual = [tuple(row) for row in joined_df.collect()]
    assert len(actual) == len(spine)
    assert set(actual) == {(*row, *get_state_as_of(*row[:2])) for row in spine}


def test_overlapping_intervals_resolve_to_max_value(spark, draw):
    days = [day(day_num) for day_num in range(1, 13)]
    intervals = make_random_intervals(draw, keys=40, most=8, span=days)
    timeline_df = timelines.resolve_overlaps(
        make_df(spark, "key int, start date, end date, value int", intervals * 2),
        ["key"],
    )
    resolved_df = timelines.with_next_update(timeline_df, ["key"]).filter(
        "value IS NOT NULL"
    )
    expected = [
        (key, dt, expected_covering_value(intervals, key, dt))
        for key in range(40)
        for dt in days[2:10]
    ]
    expected = [row for row in expected if row[2] is not None]
    assert (
        collect_sorted_rows(timelines.expand_to_days(resolved_df, days[2], days[9]))
        == expected
    )
    assert (
        collect_sorted_rows(timelines.expand_to_selected_days(resolved_df, days[2:10]))
        == expected
    )


def test_hot_key_intervals_are_compacted_to_a_few_per_day(spark, draw):
    days = [day(1) + timedelta(offset) for offset in range(150)]
    # Shorter intervals tend to have higher values, so few are dominated by an enclosing interval.
    intervals = [
        (0, start, end, draw.randrange(40) - (end - start).days)
        for start in days
        for end in days
        if start < end
    ]
    intervals += [
        (1, days[0], days[100], 5),
        (1, days[3], days[10], 7),
        (1, days[90], None, 1),
    ]
    intervals_df = make_df(spark, "key int, start date, end date, value int", intervals)
    assert timelines.compact_intervals(intervals_df, ["key"]).count() < 8 * len(days)

    change_points = sorted(
        {(key, dt) for key, *bounds, _ in intervals for dt in bounds if dt}
    )
    expected = [
        (key, dt, expected_covering_value(intervals, key, dt))
        for key, dt in change_points
    ]
    assert (
        collect_sorted_rows(timelines.resolve_overlaps(intervals_df, ["key"]))
        == expected
    )


def test_intervals_merge_only_when_contiguous_with_equal_values(spark):
    intervals = [(1, 2, 7), (2, 4, 7), (5, 6, 7), (6, 7, None), (7, None, None)]
    rows = [(0, day(start), end and day(end), value) for start, end, value in intervals]
    schema = "key int, day date, next_update_day date, value int"
    assert collect_sorted_rows(
        timelines.merge_adjacent_intervals(
            make_df(spark, schema, rows), ["key"], ["value"]
        )
    ) == [
        (0, day(1), day(4), 7),
        (0, day(5), day(6), 7),
        (0, day(6), None, None),
    ]


@pytest.mark.parametrize("page_size", [0, 10, 1000])
def test_interval_lookup_matches_brute_force_for_small_and_hot_keys(
    spark, draw, page_size
):
    span = [*range(65), 2**40]
    intervals = make_random_intervals(draw, keys=25, most=20, span=span)
    facts = [(key, point) for key in range(26) for point in [*span, 0, 70, 2**50]]
    result_df = interval_lookup(
        make_df(spark, "key int, point bigint", facts),
        make_df(spark, "key int, start bigint, end bigint, value int", intervals),
        ["key"],
        "point",
        page_size,
    )
    assert collect_sorted_rows(result_df) == [
        (*fact, expected_covering_value(intervals, *fact)) for fact in sorted(facts)
    ]


@pytest.mark.parametrize("count", [64, 65, 3000])
def test_interval_lookup_handles_many_intervals_and_bigint_limits(spark, draw, count):
    max_bigint = 2**63 - 1
    intervals = [
        (0, n * 3, n * 3 + draw.choice([1, 2, 40, 900]), n) for n in range(count - 1)
    ]
    intervals.append((0, -(2**63), max_bigint, -1))
    facts = [
        (0, point)
        for point in (
            -(2**63),
            *range(-1, 3 * count + 999, 37),
            max_bigint - 1,
            max_bigint,
        )
    ]
    result_df = interval_lookup(
        make_df(spark, "key int, point bigint", facts),
        make_df(spark, "key int, start bigint, end bigint, value int", intervals),
        ["key"],
        "point",
    )
    assert collect_sorted_rows(result_df) == [
        (*fact, expected_covering_value(intervals, *fact)) for fact in facts
    ]


def test_lookup_join_supports_aqe_skew_join_optimization(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 50 = 0, id, 0) AS key"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_ordered_scan_matches_window_functions(spark, draw, width):
    values = [None, Decimal("0.00000001"), Decimal("-3.5"), Decimal(10**20)]
    rows = [
        (key, step, draw.choice(values))
        for key in range(12)
        for step in draw.sample(range(200), 1 + key * key)
    ]
    events_df = make_df(spark, "key int, step int, value decimal(38,8)", rows)
    value_col = col("value")
    result_df = ordered_scan(
        events_df,
        ["key"],
        ["step"],
        floor(col("step") / width),
        running={"so_far": value_col},
        overall={"total": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("step")
    expected_cols = {
        "so_far": zeroifnull(F.sum(value_col).over(ordered_window)),
        "total": zeroifnull(F.sum(value_col).over(key_window)),
        "before": lag(value_col).over(ordered_window),
        "after": lead(value_col).over(ordered_window),
    }
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        events_df.withColumns(expected_cols)
    )


def test_sessionize_splits_only_when_inactivity_exceeds_gap(spark, draw):
    gap = timedelta(minutes=10)
    idle_times = [timedelta(0), gap / 3, gap, gap + timedelta(microseconds=1), 3 * gap]
    expected = []
    event_times = defaultdict(lambda: at(1, "23:00"))
    session_starts = {}
    for _ in range(400):
        key = draw.randrange(5)
        idle_time = draw.choice(idle_times)
        event_times[key] += idle_time
        if idle_time > gap or key not in session_starts:
            session_starts[key] = event_times[key]
        expected.append((key, event_times[key], session_starts[key]))
    events_df = make_df(
        spark, "key int, time timestamp_ntz", [row[:2] for row in expected]
    )
    assert collect_sorted_rows(sessionize(events_df, ["key"], "time", gap)) == sorted(
        expected
    )


def test_get_latest_per_key_sorts_nulls_lowest_and_preserves_null_values(spark):
    rows = [(1, None, 9), (1, 1, 8), (1, 2, None), (2, 1, None), (2, 1, 0)]
    latest_df = get_latest_per_key(
        make_df(spark, "key int, step int, v int", rows), ["key"], ["step", "v"]
    )
    assert collect_sorted_rows(latest_df) == [(1, 2, None), (2, 1, 0)]


def test_expand_clustered_by_day_preserves_rows_and_limits_partitions_per_day(
    spark, draw
):
    starts = [draw.randrange(1, 50) for _ in range(200)]
    rows = [
        (key, day(start), draw.choice([None, day(start + draw.randrange(1, 20))]))
        for key, start in enumerate(starts)
    ]
    intervals_df = make_df(
        spark, "key int, day date, next_update_day date", rows
    ).repartition(6)
    daily_df = timelines.expand_clustered_by_day(intervals_df, day(40))
    assert collect_sorted_rows(daily_df) == collect_sorted_rows(
        timelines.expand_to_days(intervals_df, None, day(40))
    )
    assert (
        len(set(collect_sorted_rows(daily_df.select("day", spark_partition_id()))))
        <= 2 * 40
    )


def test_interval_lookup_does_not_shuffle_facts_with_unmatched_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(5000).selectExpr("nullif(id, 0) AS key", "id % 2 AS point")
    intervals_df = session.range(10).selectExpr(
        "int(nullif(id, 0)) AS key", "0L AS start", "1L AS end", "id AS value"
    )
    result_df = interval_lookup(facts_df, intervals_df, ["key"], "point")
    assert count_shuffled_rows(result_df, "point") < 50
    assert result_df.count() == 5000
    matches = collect_sorted_rows(result_df.filter("value IS NOT NULL"), "key", "value")
    assert matches == [(None, 0), (2, 2), (4, 4), (6, 6), (8, 8)]
