"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joinwave import KeySet, Link, Module
from joinwave.procurement.platform import MODULES, VIEW_COLUMNS
from joinwave.sources.store import PendingVersion


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame via Arrow so it has size statistics, which one built from a Python list lacks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_key_set(spark, **keys) -> KeySet:
    pairs = [(module, str(key)) for module, values in keys.items() for key in values]
    return KeySet.pin(table(spark, "module string, pk string", pairs), keys)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_small_portfolio(spark, how: tuple[str, str] = ("full", "left")) -> Link:
    """Build a join of five projects, four suppliers and five contracts, one of which references a deleted project."""
    projects = [("p1", "s1"), ("p2", "s1"), ("p3", "s2"), ("p4", None), ("p5", "s3")]
    contracts = [("c1", "p1"), ("c2", "p2"), ("c3", "p3"), ("c4", "p4"), ("c5", "p9")]
    sourcing = Link(
        "sourcing",
        Module(
            "project",
            table(spark, "project_id string, p_supplier string", projects),
            "project_id",
        ),
        Module(
            "supplier",
            table(spark, "supplier_id string", [("s1",), ("s2",), ("s3",), ("s4",)]),
            "supplier_id",
        ),
        [("p_supplier", "supplier_id")],
        how[0],
    )
    contract = Module(
        "contract",
        table(spark, "contract_id string, c_project string", contracts),
        "contract_id",
    )
    return Link("portfolio", sourcing, contract, [("project_id", "c_project")], how[1])


def step(
    left="a", right="b", left_columns=("x",), right_columns=("y",), how="inner"
) -> dict:
    """Build one join step of a workflow document."""
    return {
        "LeftTable": left,
        "LeftColumnName": left_columns,
        "RightTable": right,
        "RightColumnName": right_columns,
        "JoinType": how,
    }


def join_action(target, *steps) -> dict:
    return {"Action": "Join", "TargetName": target, "Steps": steps}


def document(*actions) -> str:
    return json.dumps({"AdditionalAttributes": actions}, indent=2)


def open_procurement_database(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the procurement tables registered as views."""
    connection = duckdb.connect()
    extra_tables = "workflow_docs", "log_arrivals", "portfolio_changes"
    for name in [
        *MODULES,
        *[spec.log for spec in MODULES.values()],
        *VIEW_COLUMNS,
        *extra_tables,
    ]:
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection


def run_concurrently(action, items) -> dict[object, Future]:
    """Run ``action`` on each item and return the completed futures. Small jobs mostly wait, so use a thread pool."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(action, item) for item in items}


def parametrize_concurrently(param_name: str, values):
    """Like ``pytest.mark.parametrize``, but run cases that share the same fixtures concurrently."""

    def decorator(test_func):
        @cache
        def run_all_cases(**fixtures):
            return run_concurrently(
                lambda value: test_func(**fixtures, **{param_name: value}), values
            )

        @wraps(test_func)
        def wrapper(**kwargs):
            value = kwargs.pop(param_name)
            run_all_cases(**kwargs)[value].result()

        return pytest.mark.parametrize(param_name, values)(wrapper)

    return decorator


def get_selected_params(request, test_name: str, param_name: str) -> list:
    """Return the values of a test's parameter that are selected in this pytest run."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return [
        item.callspec.params[param_name]
        for item in module_items
        if item.originalname == test_name
    ]


@contextmanager
def recorded_writes():
    """Yield a list that records every DataFrame written to Parquet in the block, including intermediate results."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        yield written_dfs


@contextmanager
def stopped_before_commit(after: int = 0):
    """Allow ``after`` commits, then interrupt the job in the block between writing its files and committing."""
    original_commit = PendingVersion.commit
    commits = []

    def commit_or_interrupt(pending):
        if len(commits) == after:
            raise KeyboardInterrupt
        commits.append(original_commit(pending))

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(KeyboardInterrupt):
        monkeypatch.setattr(PendingVersion, "commit", commit_or_interrupt)
        yield


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    with open_procurement_database(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())
