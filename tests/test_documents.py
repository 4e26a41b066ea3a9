"""Tests for parsing, validating and loading workflow documents. The malformed documents are synthetic."""

import pytest

from joinwave import (
    CatalogTables,
    ModuleCatalog,
    ModuleSpec,
    evaluate,
    load_workflow_file,
)
from joinwave.errors import MissingTableError, SchemaError, WorkflowError
from joinwave.plans import documents, lineage
from joinwave.plans.loader import load_workflows, load_stored_inputs
from tests.helpers import (
    to_multiset,
    document,
    join_action,
    physical_plan,
    make_small_portfolio,
    step,
    table,
)

SUPPLIER_JOIN_STEP = step(
    "project", "supplier", ["p_supplier"], ["supplier_id"], "full"
)


def parse_workflow_documents(spark, **texts):
    return documents.parse_documents(
        table(spark, "workflow string, document string", texts.items())
    )


def left_join_contracts_by_project(left_table):
    return step(left_table, "contract", ["project_id"], ["c_project"], "left")


@pytest.fixture(scope="module")
def catalog(spark):
    modules = make_small_portfolio(spark).modules
    for module in modules:
        module.rows.createOrReplaceTempView(module.name)
    return ModuleCatalog(
        CatalogTables(spark),
        {module.name: ModuleSpec(module.key, "unused") for module in modules},
    )


def test_only_single_well_formed_json_object_is_readable(spark):
    valid_json = document(join_action("t", step()))
    readable = [
        "{}",
        " \r\n{ }\r\n",
        '{"AdditionalAttributes": null}',
        '{"Other": [1, {"x": 2}]}',
        valid_json,
    ]
    unreadable = [
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "7",
        '"{}"',
        "{} x",
        "{}, {}",
        "{}]}",
        "{}}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        valid_json[:-1],
        valid_json[: len(valid_json) // 2],
        valid_json + valid_json,
    ]
    texts = {f"text_{index}": text for index, text in enumerate(readable + unreadable)}
    actual = {
        row.workflow: row.readable
        for row in parse_workflow_documents(spark, **texts).collect()
    }
    assert actual == {name: text in readable for name, text in texts.items()}


def test_list_actions_preserves_positions_and_nulls(spark):
    full_document = document({"Action": "Filter"}, None, join_action("t", step(), None))
    texts = {"full": full_document, "none": document(), "cut": "{"}
    assert to_multiset(
        documents.list_actions(parse_workflow_documents(spark, **texts))
    ) == to_multiset(
        [
            ("full", True, 0, "Filter", None, None),
            ("full", True, 1, None, None, None),
            ("full", True, 2, "Join", "t", 2),
            ("none", True, None, None, None, None),
            ("cut", False, None, None, None, None),
        ]
    )


def test_steps_require_exact_join_action_and_key_pairs_require_equal_lengths(spark):
    text = document(
        {**join_action("skipped", step()), "Action": "join"},
        join_action(
            "t",
            step(left_columns=["x", None], right_columns=["y", "z"]),
            step(left_columns=[]),
            None,
        ),
    )
    steps_df = documents.join_steps(parse_workflow_documents(spark, flow=text))
    assert to_multiset(steps_df.select("action_pos", "step_pos")) == to_multiset(
        [(1, 0), (1, 1), (1, 2)]
    )
    key_pairs_df = documents.explode_join_key_pairs(steps_df).select(
        "pair_pos", "left_column", "right_column"
    )
    assert to_multiset(key_pairs_df) == to_multiset([(0, "x", "y"), (1, None, "z")])
    assert to_multiset(
        documents.find_unpaired_steps(steps_df).select("step_pos")
    ) == to_multiset([(1,), (2,)])


def test_find_problems_detects_each_problem_type(spark):
    cases = {
        "valid": (
            document(
                join_action("t", step(how=None), step("t", "c")),
                join_action("u", step("t")),
            ),
            [],
        ),
        "cut": ('{"AdditionalAttributes": [', ["unreadable"]),
        "no_steps": (document(join_action("t")), ["no_join"]),
        "null_step": (
            document(join_action("t", None)),
            ["missing_name", "bad_columns"],
        ),
        "null_targets": (document(join_action(None, step(), step())), ["missing_name"]),
        "null_column": (
            document(join_action("t", step(left_columns=[None]))),
            ["bad_columns"],
        ),
        "unequal": (
            document(join_action("t", step(left_columns=["x", "z"]))),
            ["bad_columns"],
        ),
        "upper_case": (document(join_action("t", step(how="LEFT"))), ["bad_join_type"]),
        "twice": (
            document(join_action("t", step()), join_action("t", step())),
            ["repeated_target"],
        ),
        "itself": (document(join_action("t", step("t"))), ["forward_reference"]),
        "later": (
            document(join_action("t", step("a", "u")), join_action("u", step())),
            ["forward_reference"],
        ),
    }
    problems_df = documents.find_problems(
        parse_workflow_documents(
            spark, **{name: text for name, (text, _) in cases.items()}
        )
    )
    assert to_multiset(problems_df) == to_multiset(
        (name, problem) for name, (_, expected) in cases.items() for problem in expected
    )


def test_lineage_uses_shortest_path_and_handles_cycles(spark):
    text = document(
        join_action("t", step("u", "a")),
        join_action("u", step("v", "a")),
        join_action("v", step("t", "b"), None),
    )
    sources_df = lineage.source_tables(parse_workflow_documents(spark, flow=text)).drop(
        "workflow"
    )
    assert to_multiset(sources_df) == to_multiset(
        [
            ("t", "a", 1),
            ("t", "b", 3),
            ("u", "a", 1),
            ("u", "b", 2),
            ("v", "b", 1),
            ("v", "a", 2),
        ]
    )


def test_target_is_stale_only_when_upstream_module_changed(spark):
    text = document(
        join_action("t", step("a", "b")),
        join_action("u", step("t", "a"), step("u", "c")),
    )
    stale_df = lineage.find_stale_targets(
        parse_workflow_documents(spark, flow=text), {"a": 0, "b": 0, "c": 4, "other": 9}
    )
    assert to_multiset(stale_df) == to_multiset([("flow", "u", 1, 4)])
    stale_df = lineage.find_stale_targets(
        parse_workflow_documents(spark, flow=text), {"a": 2, "c": 4}
    )
    assert to_multiset(stale_df) == to_multiset(
        [("flow", "t", 1, 2), ("flow", "u", 2, 6)]
    )


def test_documents_are_parsed_once_and_never_joined_or_grouped(spark, data_root):
    documents_df = spark.read.parquet(
        str(data_root / "sf0.001" / "workflow_docs.parquet")
    )
    for build_report in (
        documents.find_problems,
        documents.join_steps,
        lineage.source_tables,
    ):
        plan = physical_plan(build_report(documents.parse_documents(documents_df)))
        assert plan.count("from_json") == 1
        assert (
            plan.count("Exchange") == plan.count("Exchange RoundRobinPartitioning") == 1
        )


def test_workflow_file_matches_python_definition(spark, catalog, tmp_path):
    workflow_path = tmp_path / "flow.json"
    workflow_path.write_text(
        document(
            join_action("sourcing", SUPPLIER_JOIN_STEP),
            join_action("portfolio", left_join_contracts_by_project("sourcing")),
        )
    )
    workflow = load_workflow_file(str(workflow_path), catalog)
    assert to_multiset(evaluate(workflow.outputs[0])) == to_multiset(
        evaluate(make_small_portfolio(spark))
    )
    with pytest.raises(MissingTableError, match="sourcing"):
        load_stored_inputs(workflow, catalog)


def test_later_step_can_use_its_own_target_as_input(spark, catalog):
    text = document(
        join_action(
            "all",
            {**SUPPLIER_JOIN_STEP, "JoinType": None},
            left_join_contracts_by_project("all"),
        )
    )
    workflow = load_workflows(
        parse_workflow_documents(spark, flow=text), ["flow"], catalog
    )["flow"]
    assert [link.name for link in workflow.outputs] == ["all"]
    assert to_multiset(evaluate(workflow.outputs[0])) == to_multiset(
        evaluate(make_small_portfolio(spark, ("inner", "left")))
    )
    assert load_stored_inputs(workflow, catalog) == {}


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (None, WorkflowError, "not found"),
        ("", WorkflowError, "not found"),
        ('{"AdditionalAttributes": [{', WorkflowError, "unreadable"),
        (
            document(join_action("t", {**SUPPLIER_JOIN_STEP, "JoinType": "cross"})),
            WorkflowError,
            "bad_join_type",
        ),
        (
            document(join_action("t", {**SUPPLIER_JOIN_STEP, "LeftTable": "invoice"})),
            WorkflowError,
            "invoice",
        ),
        (
            document(
                join_action("t", {**SUPPLIER_JOIN_STEP, "LeftColumnName": ["vendor"]})
            ),
            SchemaError,
            "vendor",
        ),
    ],
)
def test_rejects_missing_or_invalid_workflow_file(
    catalog, tmp_path, text, error, message
):
    workflow_path = tmp_path / "flow.json"
    if text is not None:
        workflow_path.write_text(text)
    with pytest.raises(error, match=message):
        load_workflow_file(str(workflow_path), catalog)


def test_rejects_unknown_workflow_name(spark, catalog):
    with pytest.raises(WorkflowError, match="'other' not found"):
        load_workflows(parse_workflow_documents(spark, flow="{}"), ["other"], catalog)
