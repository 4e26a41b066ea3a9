"""Low-cost estimates for deciding whether a refresh or a full comparison is worth running."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.errors import WorkflowError
from joinwave.functions.columns import cols, numbered_names
from joinwave.functions.fingerprints import serialize_fields
from joinwave.operators.branches import find_leaf_branches, matching_join_values
from joinwave.operators.impact import find_connected_keys
from joinwave.operators.joins import filter_source_columns, evaluate, mark_join
from joinwave.operators.keysets import KeySet, extract_keys, with_key_only_rows
from joinwave.operators.merge import aligned_union
from joinwave.operators.ties import KeyGraph
from joinwave.plans.model import Module, View, Workflow
from joinwave.sources.scratch import write_scratch

_HASH_RANGE = 1 << 40


def estimate_affected_share(workflow: Workflow, seeds: KeySet) -> DataFrame:
    """Return each module's ``total_rows`` and ``approx_pct_affected`` by the seeds, without sampling.

    The largest modules are usually leaves: each row references one parent key and is never referenced.
    Their affected keys are not enumerated. Instead, rows are counted per join key and the counts for
    affected parents are summed.
    """
    graph = KeyGraph.of(with_key_only_rows(workflow, seeds))
    leaf_branches = {
        branch.far.module.name: branch for branch in find_leaf_branches(graph)
    }
    affected = find_connected_keys(graph, seeds, skipped=list(leaf_branches.values()))

    module_stats = []
    for name, module in workflow.modules_by_name.items():
        marked = affected.mark(workflow.key_projection(module), module, "_found")
        if branch := leaf_branches.get(name):
            key_counts = write_scratch(
                marked.groupBy(*cols(branch.far.columns), "_found").agg(
                    F.expr("count(*) _rows")
                )
            )
            marked = mark_join(
                key_counts,
                branch.far.columns,
                matching_join_values(graph, branch, affected),
                "_below",
            )
        else:
            marked = marked.withColumns({"_rows": F.lit(1), "_below": F.lit(False)})
        module_stats.append(
            marked.agg(
                F.lit(name).alias("module"),
                F.expr("coalesce(sum(_rows), 0) AS total_rows"),
                F.expr(
                    "100D * sum(if(_found OR _below, _rows, 0)) / sum(_rows) AS approx_pct_affected"
                ),
            )
        )
    return aligned_union(*module_stats)


def estimate_staleness(
    view: View, position: Column | None = None, sample_rows: int | None = None
) -> DataFrame:
    """Return one row with a view's ``stored_rows`` and ``approx_pct_stale``, the percentage matching no current row.

    The view must use only inner joins. By default every row is compared using a 64-bit hash. Each module's
    values are hashed before the join, so only join columns and hashes are shuffled.

    Pass ``sample_rows`` to estimate from a deterministic sample of about that many rows instead.
    ``position`` (for example ``_metadata.row_index``) then distinguishes duplicate stored rows;
    without it, duplicates are sampled together, which increases the sampling error.
    """
    if any(link.how != "inner" for link in view.link.links):
        raise WorkflowError(
            f"{view.name} has an outer join; compare it with snapshot_diff"
        )
    workflow, stored, stored_count = (
        Workflow(view.link),
        view.stored,
        view.stored.count(),
    )
    if sample_rows is not None:
        sample_hash = F.pmod(
            F.xxhash64(
                *cols(view.link.keys), *([] if position is None else [position])
            ),
            _HASH_RANGE,
        )
        stored = write_scratch(
            stored.filter(
                sample_hash
                < _HASH_RANGE * sample_rows // max(stored_count, sample_rows)
            )
        )
        keys = KeySet.pin(extract_keys(stored, workflow.modules), workflow.module_names)
        workflow = workflow.with_rows(lambda module: keys.restrict(module.rows, module))

    hash_exprs = {
        module: F.xxhash64(
            serialize_fields(
                module.rows.schema[name]
                for name in filter_source_columns(module, stored.columns)
            )
        )
        for module in workflow.modules
    }
    hash_columns = dict(zip(workflow.modules, numbered_names("_hash", len(hash_exprs))))

    def hash_module_rows(module: Module) -> DataFrame:
        join_columns = cols(
            [module.key, *filter_source_columns(module, view.link.join_columns)]
        )
        return module.rows.select(
            *join_columns, hash_exprs[module].alias(hash_columns[module])
        )

    current = evaluate(
        workflow.with_rows(hash_module_rows).outputs[0], list(hash_columns.values())
    )
    combined = aligned_union(
        stored.select(
            F.xxhash64(*hash_exprs.values()).alias("hash"), F.lit(True).alias("stored")
        ),
        current.select(
            F.xxhash64(*hash_columns.values()).alias("hash"),
            F.lit(False).alias("stored"),
        ),
    )
    hash_stats = combined.groupBy("hash").agg(
        F.count_if("stored").alias("copies"), F.bool_and("stored").alias("stale")
    )
    return hash_stats.agg(
        F.lit(stored_count).cast("long").alias("stored_rows"),
        F.expr(
            "try_divide(100D * sum(if(stale, copies, 0)), sum(copies)) AS approx_pct_stale"
        ),
    )
