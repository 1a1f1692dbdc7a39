"""Test money-weighted returns against their definition: zero net present value (NPV)."""

from collections import defaultdict
from itertools import pairwise

import pytest

from lendlake.definitions import build_definition_sql
from lendlake.reports.queries import position_money_weighted_return
from tests.build import ANN, BEN, CAT, MARKET_A, at, day, collect_sorted_rows
from tests.compare import run_sql


def test_growth_factor_is_two_when_price_doubles_daily(spark, world):
    world.market()
    world.rate(1, 10**16)
    for day_num in (1, 3, 4):
        world.price(day_num, 2.0**day_num)
    for day_num, user in ((1, ANN), (3, ANN), (2, BEN), (4, CAT), (5, ANN)):
        world.transfer(at(day_num), MARKET_A, user, 7)
    returns_df = position_money_weighted_return(
        spark, world.datasets(spark, as_of=day(4))
    )
    assert collect_sorted_rows(returns_df, "user", "flow_days", "daily_growth") == [
        (ANN, 3, pytest.approx(2, rel=1e-14)),
        (BEN, 2, None),
        (CAT, 0, None),
    ]


def test_growth_factor_gives_zero_npv_when_solution_is_unique(spark, data, data_dir):
    as_of = data.settings.as_of
    share_prices = {
        (row["blockchain"], row["vtoken_address"], row["day"]): row["exchange_rate"]
        * row["price"]
        for row in run_sql(
            build_definition_sql("daily_market_info"), data_dir
        ).to_pylist()
        if (row["exchange_rate"] or 0) > 0 and (row["price"] or 0) > 0
    }
    net_flows = defaultdict(lambda: defaultdict(int))
    for row in run_sql(build_definition_sql("daily_share_flows"), data_dir).to_pylist():
        *position, flow_date, net_shares = row.values()
        if flow_date <= as_of:
            net_flows[tuple(position)][flow_date] += net_shares
            net_flows[tuple(position)][as_of] -= net_shares

    solved_count = 0
    for *position, flow_days, growth in position_money_weighted_return(
        spark, data
    ).collect():
        flows = sorted(
            flow for flow in net_flows.pop(tuple(position)).items() if flow[1]
        )
        prices = [
            share_prices.get((*position[:2], flow_date)) for flow_date, _ in flows
        ]
        sign_changes = sum(
            (prev > 0) != (curr > 0) for (_, prev), (_, curr) in pairwise(flows)
        )
        assert flow_days == len(flows)
        assert (growth is not None) == (all(prices) and sign_changes == 1)
        if growth is not None:
            npv_below, npv_above = (
                sum(
                    float(net_shares)
                    * price
                    / growth_bound ** (flow_date - flows[0][0]).days
                    for (flow_date, net_shares), price in zip(flows, prices)
                )
                for growth_bound in (growth * (1 - 1e-10), growth * (1 + 1e-10))
            )
            assert npv_below * npv_above < 0
            solved_count += 1
    assert not net_flows
    assert solved_count
