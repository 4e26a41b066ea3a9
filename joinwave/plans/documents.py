"""Parse workflow documents into DataFrames of actions, join steps, join key pairs and validation errors.

A document is a JSON object that lists actions; the steps of its ``Join`` actions are the links of
a workflow. Each document is processed within its own row, so no joins or aggregations are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.plans.model import JOIN_TYPES
from joinwave.sources.scratch import input_bytes

# DDL schema of a workflow document.
DOCUMENT_FIELDS = """
    AdditionalAttributes array<struct<
        Action string,
        TargetName string,
        Steps array<struct<
            LeftTable string,
            LeftColumnName array<string>,
            RightTable string,
            RightColumnName array<string>,
            JoinType string>>>>
"""

# Spark's default file split size.
_SPLIT_BYTES = 128 * 1024 * 1024

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}

_JOIN_STEPS = """
    coalesce(flatten(array_compact(transform(actions, (action, action_pos) ->
        CASE WHEN action.Action = 'Join' THEN transform(action.Steps, (step, step_pos) -> named_struct(
            'action_pos', action_pos,
            'step_pos', step_pos,
            'action', action.Action,
            'target_name', action.TargetName,
            'left_table', step.LeftTable,
            'left_columns', step.LeftColumnName,
            'right_table', step.RightTable,
            'right_columns', step.RightColumnName,
            'join_type', step.JoinType)) END))), array())
"""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read multi-line JSON files into ``workflow`` (the file name), ``readable`` and ``actions`` columns."""
    reader = spark.read.schema(f"{DOCUMENT_FIELDS}, _malformed string").options(
        **_STRICT_JSON
    )
    raw_df = reader.json(str(path), multiLine=True)
    workflow_name = F.regexp_replace("_metadata.file_name", r"\.json$", "")
    content = F.struct("_malformed", "AdditionalAttributes")
    return _build_documents(
        raw_df, workflow_name, content, "_malformed IS NULL", "AdditionalAttributes"
    )


def parse_documents(
    df: DataFrame, name_column: str = "workflow", json_column: str = "document"
) -> DataFrame:
    """Parse a column of JSON strings into ``workflow``, ``readable`` and ``actions`` columns.

    A string is readable if it is exactly one well-formed JSON object whose field types match the schema.
    """
    # The JSON parser stops after the first value and ignores trailing content. To detect that, wrap the string
    # in an array followed by a sentinel it cannot contain (its own hash), which must parse as the second element.
    sentinel = F.sha2(F.col(json_column), 256)
    wrapped_json = F.concat(
        F.lit('{"items": ['),
        F.col(json_column),
        F.lit(', {"_mark": "'),
        sentinel,
        F.lit('"}]}'),
    )
    schema = f"items array<struct<{DOCUMENT_FIELDS}, _mark string>>, _malformed string"
    content = F.struct(
        F.from_json(wrapped_json, schema, _STRICT_JSON).alias("json"),
        sentinel.alias("mark"),
    )
    readable_expr = "json._malformed IS NULL AND get(json.items, 0) IS NOT NULL AND get(json.items, 1)._mark = mark"
    actions_expr = "get(json.items, 0).AdditionalAttributes"
    return _build_documents(
        _repartition_for_parsing(df.select(name_column, json_column)),
        F.col(name_column),
        content,
        readable_expr,
        actions_expr,
    )


def list_actions(documents: DataFrame) -> DataFrame:
    """Return one row per action, or one null-padded row for a document that is unreadable or has no actions."""
    actions_df = documents.select(
        "workflow",
        "readable",
        F.posexplode_outer("actions").alias("action_pos", "item"),
    )
    return actions_df.selectExpr(
        "workflow",
        "readable",
        "action_pos",
        "item.Action AS action",
        "item.TargetName AS target_name",
        "array_size(item.Steps) AS step_count",
    )


def with_join_steps(documents: DataFrame) -> DataFrame:
    """Return ``workflow``, ``readable`` and ``steps``, an ordered array of each document's join steps."""
    return documents.select(
        "workflow", "readable", _evaluate_once(F.expr(_JOIN_STEPS)).alias("steps")
    )


def join_steps(documents: DataFrame) -> DataFrame:
    """Return one row per join step, with its position, target, inputs, join columns and join type."""
    return with_join_steps(documents).select("workflow", F.inline("steps"))


def explode_join_key_pairs(steps_df: DataFrame) -> DataFrame:
    """Return one row per left/right join column pair, skipping steps whose columns cannot be paired."""
    pairs = F.posexplode(F.arrays_zip("left_columns", "right_columns")).alias(
        "pair_pos", "pair"
    )
    pairs_df = steps_df.filter(
        _is_pairable(F.col("left_columns"), F.col("right_columns"))
    ).select("*", pairs)
    return pairs_df.selectExpr(
        "workflow",
        "action_pos",
        "step_pos",
        "pair_pos",
        "target_name",
        "left_table",
        "pair.left_columns AS left_column",
        "right_table",
        "pair.right_columns AS right_column",
    )


def find_unpaired_steps(steps_df: DataFrame) -> DataFrame:
    """Return the steps whose join column lists are missing, empty or of unequal length."""
    return steps_df.filter(~_is_pairable(F.col("left_columns"), F.col("right_columns")))


def with_validation_errors(documents: DataFrame) -> DataFrame:
    """Return ``workflow``, ``steps`` and ``problems``, an array of the errors that prevent the workflow from running."""
    targets = F.col("steps.target_name")

    def any_step_matches(predicate) -> Column:
        return F.array_size(F.filter("steps", predicate)) > 0

    def first_target_index(name: Column) -> Column:
        return F.array_position(targets, name) - 1

    def has_missing_name(step: Column) -> Column:
        return (
            step.target_name.isNull()
            | step.left_table.isNull()
            | step.right_table.isNull()
        )

    def has_invalid_columns(step: Column) -> Column:
        contains_null = F.exists(
            F.concat(step.left_columns, step.right_columns), lambda name: name.isNull()
        )
        return ~_is_pairable(step.left_columns, step.right_columns) | contains_null

    def has_duplicate_target(step: Column, position: Column) -> Column:
        reads_own_target = step.left_table.eqNullSafe(
            step.target_name
        ) | step.right_table.eqNullSafe(step.target_name)
        return (first_target_index(step.target_name) < position) & ~reads_own_target

    def has_forward_reference(step: Column, position: Column) -> Column:
        return (first_target_index(step.left_table) >= position) | (
            first_target_index(step.right_table) >= position
        )

    checks = {
        "unreadable": ~F.col("readable"),
        "no_join": F.col("readable") & (F.array_size("steps") == 0),
        "missing_name": any_step_matches(has_missing_name),
        "bad_columns": any_step_matches(has_invalid_columns),
        "bad_join_type": any_step_matches(
            lambda step: ~step.join_type.isin(*JOIN_TYPES)
        ),
        "repeated_target": any_step_matches(has_duplicate_target),
        "forward_reference": any_step_matches(has_forward_reference),
    }
    errors = F.array_compact(
        F.array(*[F.when(failed, error_code) for error_code, failed in checks.items()])
    )
    return with_join_steps(documents).select(
        "workflow", "steps", _evaluate_once(errors).alias("problems")
    )


def find_problems(documents: DataFrame) -> DataFrame:
    """Return one row per ``workflow`` and validation error (``problem``)."""
    return with_validation_errors(documents).select(
        "workflow", F.explode("problems").alias("problem")
    )


def _is_pairable(left: Column, right: Column) -> Column:
    return F.coalesce(
        (F.array_size(left) > 0) & (F.array_size(left) == F.array_size(right)),
        F.lit(False),
    )


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition small inputs so that parsing uses all cores.

    JSON compresses so well that a table with only a few splits can still take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if input_bytes(df) < parallelism * _SPLIT_BYTES
        else df
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark evaluates it once per row instead of once per reference."""
    return F.explode(F.array(expr))


def _build_documents(
    df: DataFrame,
    workflow_name: Column,
    content: Column,
    readable_expr: str,
    actions_expr: str,
) -> DataFrame:
    parsed_df = df.select(
        workflow_name.alias("workflow"), _evaluate_once(content).alias("content")
    ).select("workflow", "content.*")
    validated_df = parsed_df.withColumn(
        "readable", F.coalesce(F.expr(readable_expr), F.lit(False))
    )
    return validated_df.select(
        "workflow",
        "readable",
        F.when(F.col("readable"), F.expr(actions_expr)).alias("actions"),
    )
