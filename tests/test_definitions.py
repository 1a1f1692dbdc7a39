"""Test that every query with a SQL definition matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendlake.cli import discover_queries
from lendlake.definitions import build_definition_sql, definitions
from lendlake.jobs.queries import full_refresh_run
from lendlake.jobs.warehouse import TABLES, Warehouse
from lendlake.plans.datasets import Datasets
from lendlake.storage.scratch import ScratchDirectory
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
STORED_TABLE_QUERIES = ["segment_balance_breakdown", "warehouse_table_checks"]
WRITE_QUERIES = [*TABLES, "full_refresh_run"]
QUERIES_WITH_DEFINITIONS = sorted(
    QUERIES.keys() & definitions().keys() - {*WRITE_QUERIES, *STORED_TABLE_QUERIES}
)
SLOW_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


@pytest.fixture(scope="module")
def started(request, spark, data):
    """Yield a (result, physical plan) future for each selected query, keyed by name.

    Queries run concurrently because a single small query leaves cores idle.
    """

    def run_query(name):
        df = QUERIES[name](spark, data)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    tests = [item for item in request.session.items if item.module is request.module]
    selected = {test.callspec.params.get("name") for test in tests}
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_DEFINITIONS
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(started, data_dir, name):
    actual, plan = started[name].result()
    assert_same_rows(actual, run_sql(build_definition_sql(name), data_dir))
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("table", TABLES)
def test_table_build_plans_have_no_slow_operators(
    spark, awkward_dir, monkeypatch, table
):
    step_dfs = []
    original_save = ScratchDirectory.save
    monkeypatch.setattr(
        ScratchDirectory,
        "save",
        lambda *args: step_dfs.append(args[1]) or original_save(*args),
    )
    step_dfs.append(TABLES[table].build(Datasets.open(spark, awkward_dir), None))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plans]


def test_warehouse_tables_and_reports_match_sql_definitions(
    spark, data, data_dir, tmp_path
):
    results = {"full_refresh_run": full_refresh_run(spark, data, str(tmp_path))}
    warehouse = Warehouse(spark, str(tmp_path))
    results |= {name: warehouse.read(name) for name in TABLES}
    warehouse_data = warehouse.datasets(data.inputs, data.settings)
    for name in ("monthly_revenue", "collateral_debt_matrix", *STORED_TABLE_QUERIES):
        results[name] = QUERIES[name](spark, warehouse_data)

    for name, df in results.items():
        assert_same_rows(df, run_sql(build_definition_sql(name), data_dir))
