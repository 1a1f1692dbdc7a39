import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake.cli import STREAMING_JOBS, main, discover_queries
from lendlake.sources.schemas import SCHEMAS
from tests.build import ANN, MARKET_A, make_arrow_table, at, day


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_user_stats") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_query_and_streaming_job():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == {
        *discover_queries(),
        *STREAMING_JOBS,
    }


def test_run_builds_tables_and_query_reports_on_them(spark, world, tmp_path, capsys):
    world.market()
    world.price(1, 2.0)
    world.rate(1, 10**16)
    world.event(at(1), "mint", 1, shares=5 * 10**8)
    path_args = [
        "--inputs",
        world.write(tmp_path / "in"),
        "--warehouse",
        f"{tmp_path}/tables",
    ]
    run_args = ["run", *path_args, "--as-of", str(day(1)), "--select"]

    assert main([*run_args, "daily_market_stats"]) == 1
    assert "needs daily_market_info" in capsys.readouterr().err
    assert main([*run_args, "daily_market_info", "daily_market_stats"]) == 0
    query_args = ["query", "protocol_daily_totals", *path_args, "--as-of", str(day(1))]
    assert main([*query_args, "--output", f"{tmp_path}/out"]) == 0
    assert pq.read_table(tmp_path / "out")["usd_supply"].to_pylist() == [10.0] * 3


def test_query_requires_explicit_dates_and_does_not_modify_warehouse(
    spark, world, tmp_path, capsys
):
    world.market()
    world.rate(90, 10**16)
    world.transfer(at(90), MARKET_A, ANN, 5)
    for day_no in range(90, 98):
        world.price(day_no, 2.0)
    path_args = [
        "--inputs",
        world.write(tmp_path / "in"),
        "--warehouse",
        f"{tmp_path}/tables",
    ]
    assert main(["run", *path_args, "--as-of", "2024-01-05"]) == 0
    files_before = set((tmp_path / "tables").rglob("*"))

    with pytest.raises(SystemExit):
        main(["query", "daily_user_stats", *path_args])
    backdated_args = [*path_args, "--as-of", "2023-12-31"]
    assert (
        main(
            [
                "query",
                "daily_user_stats",
                *backdated_args,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 8
    assert set((tmp_path / "tables").rglob("*")) == files_before

    assert main(["query", "user_segments", *backdated_args]) == 1
    assert "--first-day" in capsys.readouterr().err


def test_stream_looks_up_prices_for_any_event_date(spark, world, tmp_path):
    world.market()
    world.price(95, 3.0, feed="extra")
    events = make_arrow_table(
        SCHEMAS["user_events"], [world.event(at(95), "borrow", 10**6)]
    )
    (tmp_path / "user_events").mkdir()
    pq.write_table(events, tmp_path / "user_events" / "january.parquet")
    path_args = ["--inputs", world.write(tmp_path / "in"), "--landing", str(tmp_path)]
    assert (
        main(["stream", "priced_actions", *path_args, "--target", f"{tmp_path}/live"])
        == 0
    )
    assert pq.read_table(tmp_path / "live/priced_actions/actions")[
        "price"
    ].to_pylist() == [3.0]
