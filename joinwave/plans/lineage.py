"""Table-level lineage for the join targets in workflow documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.plans.documents import with_join_steps

# Breadth-first search: level 0 is the target, and each later level lists the inputs first reached at that
# depth. The number of steps bounds the path length, and skipping visited names handles cycles.
_DEPENDENCY_LEVELS = """
    aggregate(steps, array(array(target_name)), (levels, unused) ->
        CASE WHEN array_size(element_at(levels, -1)) = 0 THEN levels
        ELSE array_append(levels, array_except(
            array_compact(flatten(transform(
                filter(steps, step -> array_contains(element_at(levels, -1), step.target_name)),
                step -> array(step.left_table, step.right_table)))),
            flatten(slice(levels, 2, array_size(levels)))))
        END)
"""


def resolve_dependencies(documents: DataFrame) -> DataFrame:
    """Return each ``input_name`` that a workflow's ``target_name`` depends on, directly or transitively.

    ``depth`` is the shortest path length between the two, and ``is_source`` is true if no step produces
    the input. Dependencies never cross documents, so they are resolved within each document's row.
    """
    targets_df = with_join_steps(documents).selectExpr(
        "workflow",
        "steps",
        "explode(array_distinct(array_compact(steps.target_name))) AS target_name",
    )
    levels_df = targets_df.selectExpr(
        "workflow",
        "target_name",
        "steps.target_name AS targets",
        f"posexplode({_DEPENDENCY_LEVELS}) AS (depth, inputs)",
    )
    inputs_df = levels_df.filter("depth > 0").withColumn(
        "input_name", F.explode("inputs")
    )
    return inputs_df.selectExpr(
        "workflow",
        "target_name",
        "input_name",
        "depth",
        "array_position(targets, input_name) = 0 AS is_source",
    )


def source_tables(documents: DataFrame) -> DataFrame:
    """Return each upstream ``source_table`` and its ``depth`` per ``workflow`` and ``target_name``."""
    sources_df = resolve_dependencies(documents).filter("is_source")
    return sources_df.selectExpr(
        "workflow", "target_name", "input_name AS source_table", "depth"
    )


def find_stale_targets(
    documents: DataFrame, changed_key_counts: Mapping[str, int]
) -> DataFrame:
    """Return the targets downstream of a changed module, given the number of changed keys per module."""
    counts_map = F.map_from_arrays(
        F.lit(list(changed_key_counts)).cast("array<string>"),
        F.lit(list(changed_key_counts.values())).cast("array<bigint>"),
    )
    changed_df = (
        resolve_dependencies(documents)
        .withColumn("keys", F.try_element_at(counts_map, "input_name"))
        .filter("keys > 0")
    )
    return changed_df.groupBy("workflow", "target_name").agg(
        F.count("*").cast("int").alias("changed_modules"),
        F.sum("keys").alias("changed_keys"),
    )
