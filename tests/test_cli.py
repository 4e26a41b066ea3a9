"""Tests for the CLI, run against tables in the Spark session catalog."""

import json
import uuid
from datetime import datetime

import pytest

from joinwave import ResultStore
from joinwave.cli import FAILURE, SUCCESS, VIEWS_DIFFER, main
from tests.helpers import (
    to_multiset,
    document,
    join_action,
    make_small_portfolio,
    step,
    table,
)


class Deployment:
    """Test deployment of the small portfolio in an isolated database, with workflow and config files."""

    def __init__(self, spark, folder):
        self._spark = spark
        self.folder = folder
        self.database = f"db_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.database}")
        modules = {}
        for module in make_small_portfolio(spark).modules:
            name = self.name(module.name)
            module.rows.write.saveAsTable(name)
            table(
                spark, f"{module.key} string, changed_at timestamp", []
            ).write.saveAsTable(f"{name}_log")
            modules[name] = {
                "key": module.key,
                "log": f"{name}_log",
                "time_column": "changed_at",
            }

        supplier_join = step(
            self.name("project"),
            self.name("supplier"),
            ["p_supplier"],
            ["supplier_id"],
            "full",
        )
        contract_join = step(
            self.name("sourcing"),
            self.name("contract"),
            ["project_id"],
            ["c_project"],
            "left",
        )
        workflow = document(
            join_action(self.name("sourcing"), supplier_join),
            join_action("portfolio", contract_join),
        )
        (folder / "flow.json").write_text(workflow)
        config = {
            "workflow": str(folder / "flow.json"),
            "modules": modules,
            "since": "2023-07-01",
        }
        (folder / "config.json").write_text(
            json.dumps(config | {"output": str(folder)})
        )

    def name(self, table_name):
        return f"{self.database}.{table_name}"

    def add_contract(self, contract_id, project_id, logged_at=None):
        self._spark.sql(
            f"INSERT INTO {self.name('contract')} VALUES ('{contract_id}', '{project_id}')"
        )
        if logged_at:
            self._spark.sql(
                f"INSERT INTO {self.name('contract_log')} VALUES ('{contract_id}', TIMESTAMP '{logged_at}')"
            )

    def run(self, command, *options):
        return main([command, str(self.folder / "config.json"), *options], self._spark)

    def store(self, name):
        return ResultStore(self._spark, str(self.folder / name))


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, tmp_path)


def test_run_publishes_atomically(deployment):
    deployment.add_contract("c6", "p5", datetime(2023, 7, 2))
    store = deployment.store("affected")
    assert deployment.run("check") == SUCCESS
    assert deployment.run("run") == FAILURE, "the stored sourcing table does not exist"
    assert deployment.run("run", "--ignore-stored", "--max-rounds", "1") == FAILURE
    assert store.version_numbers() == []

    for _ in range(2):
        assert deployment.run("run", "--ignore-stored") == SUCCESS
        assert to_multiset(store.read("merged_portfolio")) == to_multiset(
            [("p5", "s3", "s3", "c6", "p5")]
        )
    assert to_multiset(store.read(deployment.name("supplier"))) == to_multiset(
        [("s3",)]
    )
    assert store.read("key_growth").count() == 6

    assert deployment.run("catch-up") == SUCCESS
    assert deployment.store("batches").read("affected_keys").count() == 3


def test_rebuild_refresh_stream_and_verify_views(deployment):
    assert deployment.run("rebuild") == SUCCESS
    deployment.add_contract("c6", "p5", datetime(2023, 7, 2))
    deployment.add_contract("c7", "p3", datetime(2023, 7, 3))

    assert deployment.run("refresh", "--until", "2023-07-03") == SUCCESS
    assert deployment.store("views").latest().state["cutoff"] == "2023-07-03T00:00:00"
    assert deployment.run("verify") == VIEWS_DIFFER
    assert to_multiset(
        deployment.store("differences").read("portfolio")
    ) == to_multiset([("p3", "s2", "c7", 0, 1)])

    assert deployment.run("stream") == SUCCESS
    assert deployment.run("verify") == SUCCESS

    # Late-arriving log row: its timestamp is earlier than the current cutoff.
    deployment.add_contract("c8", "p1", datetime(2023, 7, 2))
    assert deployment.run("refresh") == SUCCESS
    assert deployment.run("verify") == SUCCESS
    assert deployment.store("views").latest().state["cutoff"] > "2023-07-04"


@pytest.mark.parametrize("text", [None, "{", "[]", '{"modules": {}, "since": "soon"}'])
def test_reports_missing_or_invalid_config(spark, tmp_path, caplog, text):
    # The invalid configs are synthetic test data.
    if text is not None:
        (tmp_path / "config.json").write_text(text)
    assert main(["check", str(tmp_path / "config.json")], spark) == FAILURE
    assert "configuration" in caplog.text
