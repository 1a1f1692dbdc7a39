"""Command-line interface. See `python -m lendlake --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.times import EPOCH
from lendlake.jobs.loading import load_input, load_minute_prices
from lendlake.jobs.warehouse import TABLES, RunFailed, Warehouse
from lendlake.plans.datasets import Datasets
from lendlake.session import create_cluster_session, create_local_session
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.inputs import Inputs
from lendlake.sources.stacking import SOURCE_PARTITION_COLUMNS
from lendlake.storage.compaction import compact
from lendlake.streaming.alerts import LeverageAlerts
from lendlake.streaming.balances import ShareBalances
from lendlake.streaming.candles import PriceCandles
from lendlake.streaming.deposits import DepositMatch
from lendlake.streaming.events import EventIngest, PricedActions
from lendlake.streaming.markets import AccrualDays, MarketFlows
from lendlake.streaming.sessions import WalletSessions

_QUERY_PACKAGES = ("plans", "jobs", "reports", "audits", "sketches", "graph", "ml")
_QUERIES_REQUIRING_FIRST_DAY = (
    "user_segments",
    "wallet_segment_versions",
    "supply_concentration",
    "time_weighted_shares",
)

STREAMING_JOBS = {
    "event_ingest": EventIngest,
    "priced_actions": PricedActions,
    "market_flows": MarketFlows,
    "accrual_days": AccrualDays,
    "share_balances": ShareBalances,
    "mint_transfer_match": DepositMatch,
    "wallet_sessions": WalletSessions,
    "price_candles": PriceCandles,
    "leverage_alerts": LeverageAlerts,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each query package's `queries` module, keyed by name."""
    modules = [
        import_module(f"lendlake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    settings = (
        Settings.from_toml(args.settings.read_text()) if args.settings else DEFAULTS
    )
    # Take the date range from the arguments only, because a default would silently truncate data.
    settings = replace(
        settings, first_day=args.first_day or EPOCH, as_of=args.as_of or EPOCH
    )
    spark = create_local_session(args.local) if args.local else create_cluster_session()
    try:
        args.handler(spark, args, settings)
    except (RunFailed, AnalysisException, ValueError, OSError) as error:
        print(f"lendlake: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Build or refresh the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.run(_build_inputs(spark, args), settings, args.select, args.full_refresh)


def _repair(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Rewrite the daily partitions made stale by late-arriving rows."""
    warehouse = Warehouse(spark, args.warehouse)
    repaired = warehouse.repair(_build_inputs(spark, args), settings, args.select)
    repaired.groupBy("table_name").count().withColumnRenamed("count", "days").show(
        truncate=False
    )


def _compact(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Compact small files in the warehouse tables."""
    tables = Warehouse(spark, args.warehouse).tables
    for name in args.select or TABLES:
        print(f"{name}: {len(compact(tables[name]))} days rewritten")


def _query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a dataset, report, audit or model query, and show or save the result."""
    if args.name in _QUERIES_REQUIRING_FIRST_DAY and not args.first_day:
        raise ValueError(f"{args.name} reports on a period, and needs --first-day")
    query = discover_queries()[args.name]
    inputs = _build_inputs(spark, args)
    if args.warehouse:
        datasets = Warehouse(spark, args.warehouse).datasets(inputs, settings)
    else:
        datasets = Datasets(inputs, settings)
    # Only `run`, `repair` and `compact` may modify the warehouse tables.
    builds_tables = args.name in (*TABLES, "full_refresh_run")
    options = {
        "target": None if builds_tables else args.warehouse,
        "cutoff": args.cutoff,
    }
    supported_options = options.keys() & inspect.signature(query).parameters.keys()
    result = query(
        spark, datasets, **{name: options[name] for name in supported_options}
    )
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a streaming job on the files that arrive in a landing folder."""
    datasets = Datasets(_build_inputs(spark, args), settings)
    job = STREAMING_JOBS[args.name](spark, f"{args.target}/{args.name}", datasets)
    streams = Inputs.from_landing(spark, args.landing, args.files_per_batch)
    if args.every:
        job.start(streams, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(streams)


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Union an input's sources into one table, or refresh the minute prices."""
    if args.name in SOURCE_PARTITION_COLUMNS:
        load_input(spark, args.sources, args.name, args.inputs, settings)
    else:
        feed = Inputs(lambda _: spark.read.parquet(args.sources))
        load_minute_prices(feed, args.inputs, settings)


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    if args.database:
        inputs = Inputs.from_catalog(spark, args.database)
    else:
        inputs = Inputs.from_folder(spark, args.inputs)
    return (
        inputs.ingested_before(args.ingested_before) if args.ingested_before else inputs
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", type=Path, help="TOML file that overrides default settings"
    )
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    input_parser = argparse.ArgumentParser(add_help=False)
    source_group = input_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inputs", help="folder of the raw tables")
    source_group.add_argument("--database", help="catalog database of the raw tables")
    input_parser.add_argument(
        "--ingested-before",
        type=datetime.fromisoformat,
        help="ignore rows that landed since",
    )

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse tables"
    )
    table_parser.add_argument(
        "--select", nargs="+", choices=list(TABLES), help="only these tables"
    )

    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="last day to cover"
    )

    parser = argparse.ArgumentParser(prog="lendlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, common_parser]
        )
        subparser.set_defaults(handler=handler, as_of=None, first_day=None)
        return subparser

    run_parser = add_command("run", _run, input_parser, table_parser, as_of_parser)
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild all days"
    )
    add_command("repair", _repair, input_parser, table_parser, as_of_parser)
    add_command("compact", _compact, table_parser)

    query_parser = add_command("query", _query, input_parser, as_of_parser)
    query_parser.add_argument(
        "name", choices=list(discover_queries()), metavar="NAME", help="see `list`"
    )
    query_parser.add_argument(
        "--warehouse", help="read its tables; store models and exports here"
    )
    query_parser.add_argument(
        "--first-day", type=date.fromisoformat, help="start of a reporting period"
    )
    query_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day that a model predicts"
    )
    query_parser.add_argument(
        "--output", help="new folder for the rows; without it, a few are shown"
    )
    query_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )

    stream_parser = add_command("stream", _stream, input_parser)
    stream_parser.add_argument("name", choices=list(STREAMING_JOBS))
    stream_parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per stream"
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder for tables and checkpoints"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files of a stream per batch"
    )

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "name", choices=[*SOURCE_PARTITION_COLUMNS, "prices_minute"]
    )
    load_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="replace only its recent prices"
    )
    load_parser.add_argument(
        "--sources", required=True, help="folder of the input's sources"
    )
    load_parser.add_argument(
        "--inputs", required=True, help="folder of the raw tables, to store it in"
    )
    return parser
