"""Tests for the join model: modules, links, workflows and views."""

import pytest

from joinwave import Link, Module, View, Workflow
from joinwave.errors import SchemaError, WorkflowError
from tests.helpers import make_small_portfolio, table


@pytest.fixture(scope="module")
def portfolio(spark):
    return make_small_portfolio(spark)


def test_module_requires_primary_key_column(spark):
    with pytest.raises(SchemaError, match="orders lacks column.*order_id"):
        Module("orders", table(spark, "id int", []), "order_id")


@pytest.mark.parametrize(
    ("on", "how", "error"),
    [
        ([("p_supplier", "supplier_id")], "cross", WorkflowError),
        ([], "inner", WorkflowError),
        ([("supplier_id", "p_supplier")], "inner", SchemaError),
        ([("p_supplier", "missing")], "inner", SchemaError),
    ],
)
def test_invalid_links_are_rejected(portfolio, on, how, error):
    with pytest.raises(error):
        Link("bad", portfolio.left.left, portfolio.left.right, on, how)


def test_self_join_requires_alias(portfolio):
    projects = portfolio.left.left
    with pytest.raises(SchemaError, match="more than one column"):
        Link("bad", projects, projects, [("p_supplier", "project_id")])
    link = Link(
        "good",
        projects,
        projects.aliased("other_"),
        [("p_supplier", "other_p_supplier")],
    )
    assert Workflow(link).module_names == ["project"]


def test_links_are_topologically_sorted_and_only_terminal_links_are_outputs(portfolio):
    workflow = Workflow(portfolio, portfolio.left)
    assert [link.name for link in workflow.links] == ["sourcing", "portfolio"]
    assert workflow.outputs == [portfolio]


def test_key_projection_selects_primary_key_once_then_join_columns(spark):
    lines = Module(
        "line", table(spark, "note string, currency string, line_id int", []), "line_id"
    )
    rates = Module(
        "rate",
        table(spark, "rate_id int, r_line int, r_currency string", []),
        "rate_id",
    )
    workflow = Workflow(
        Link(
            "priced", lines, rates, [("line_id", "r_line"), ("currency", "r_currency")]
        )
    )
    assert workflow.key_projection(lines).columns == ["line_id", "currency"]


def test_view_requires_all_primary_keys_in_stored_and_selected_columns(
    spark, portfolio
):
    with pytest.raises(SchemaError, match="stored view portfolio lacks.*contract_id"):
        View(portfolio, table(spark, "project_id string, supplier_id string", []))
    stored_df = table(
        spark, "project_id string, supplier_id string, contract_id string", []
    )
    with pytest.raises(SchemaError, match="must keep.*supplier_id"):
        View(portfolio, stored_df, ["project_id", "contract_id"])
