"""Exact, byte-level detection of duplicate windows around a repeated core.

Each row is one occurrence of a ``core`` at offset ``anchor`` in a ``node``, with the context bytes ``before``
and ``after`` the core that its windows span. A window takes ``lead`` bytes from before the core and
``slack - lead`` from after it, so two windows are equal if their core, lead and context bytes match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.llm.batches import byte_view, split_at_offsets, rebatch_by_key
from joinwave.llm.ranking import rank_duplicate_keys
from joinwave.llm.rows import NODE_TYPE
from joinwave.operators.joins import mark_join
from joinwave.sources.scratch import materialize, write_scratch

CONTEXT_SCHEMA = f"node {NODE_TYPE}, anchor long, core long, slack long, before binary, after binary, surplus boolean"

_STARTS_SCHEMA = f"node {NODE_TYPE}, first long, last long"

# Occurrences that match on these columns have identical windows across the whole range of start offsets.
_CONTEXT_KEY_COLUMNS = ["core", "slack", "before", "after"]
_START_RANGE_EXPRS = (
    "anchor - length(before) AS first",
    "anchor - slack + length(after) AS last",
)


def find_repeated_starts(contexts: DataFrame, max_group_rows: int) -> DataFrame:
    """Return ``node`` and the start offsets ``first`` and ``last`` of repeated windows that overlap or coincide.

    Together these cover all repeated windows. A core with at most ``max_group_rows`` occurrences is
    compared within one task. Windows of more frequent cores go through a distributed sort.
    Occurrences flagged ``surplus`` are known to be full duplicates and skip both paths.
    """
    candidates = contexts.filter("NOT surplus").drop("surplus")
    hot_cores = materialize(
        candidates.groupBy("core")
        .count()
        .filter(F.col("count") > max_group_rows)
        .select("core")
    )
    flagged = mark_join(candidates, ["core"], hot_cores, "frequent")
    partitioned = (
        flagged.filter("NOT frequent")
        .drop("frequent")
        .repartition("core")
        .sortWithinPartitions("core")
    )
    known_starts = contexts.filter("surplus").selectExpr("node", *_START_RANGE_EXPRS)
    starts = partitioned.mapInArrow(_compare_groups, _STARTS_SCHEMA).union(known_starts)
    return (
        starts.union(_sort_windows(flagged.filter("frequent").drop("frequent")))
        if hot_cores.count
        else starts
    )


def prune_periodic_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Prune runs of identical occurrences in periodic text, keeping enough to preserve window coverage."""
    if len(batch) < 3:
        return batch
    anchor = batch["anchor"].to_numpy()
    spacing = length // 2
    key_columns = (
        *batch["node"].flatten(),
        batch["core"],
        batch["before"],
        batch["after"],
    )
    matches = [
        pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in key_columns
    ]
    continues_run = np.all(
        [*matches, np.diff(anchor) > 0, np.diff(anchor) <= spacing], axis=0
    )
    is_redundant = (
        continues_run[:-1] & continues_run[1:] & (np.diff(anchor // spacing)[:-1] == 0)
    )
    return batch.filter(~np.pad(is_redundant, 1))


def flag_redundant_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add a ``surplus`` flag, set on all but two rows per context key. Two are enough to detect every match."""
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in _CONTEXT_KEY_COLUMNS]
    ).to_numpy()
    current, lagged = (
        batch.select(_CONTEXT_KEY_COLUMNS).take(indices)
        for indices in (order[2:], order[:-2])
    )
    matches = [
        pc.equal(current[name], lagged[name]).to_numpy(zero_copy_only=False)
        for name in _CONTEXT_KEY_COLUMNS
    ]
    is_redundant = np.zeros(len(batch), bool)
    is_redundant[order[2:]] = np.all(matches, axis=0)
    return batch.append_column("surplus", pa.array(is_redundant))


def _sort_windows(contexts: DataFrame) -> DataFrame:
    """Find fully duplicated contexts, then explode one occurrence per context key to find duplicate windows."""
    duplicate_contexts = rank_duplicate_keys(
        contexts.selectExpr("node", *_CONTEXT_KEY_COLUMNS, *_START_RANGE_EXPRS),
        _CONTEXT_KEY_COLUMNS,
    )

    distinct_contexts = write_scratch(
        contexts.groupBy(_CONTEXT_KEY_COLUMNS).agg(
            F.expr("min(struct(node, anchor)) AS one")
        )
    )
    windows = distinct_contexts.selectExpr(
        "*", "explode(sequence(slack - length(after), length(before))) AS lead"
    ).selectExpr(
        "one.node",
        "one.anchor - lead AS first",
        "core",
        "lead",
        "substring(concat(before, after), int(length(before) - lead + 1), int(slack)) AS fringe",
    )
    duplicate_windows = rank_duplicate_keys(windows, ["core", "lead", "fringe"])
    return duplicate_contexts.select("node", "first", "last").union(
        duplicate_windows.select("node", "first", "first")
    )


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "core"):
        num_rows = len(batch)
        slack = batch["slack"].to_numpy()
        left_order, left_lcp = _sort_with_lcp(
            batch["core"], _reverse_bytes(batch["before"])
        )
        right_order, right_lcp = _sort_with_lcp(batch["core"], batch["after"])
        right_rank = np.argsort(right_order)[left_order]
        required_lead = slack[right_order] - right_lcp

        # Rows with a common prefix form a contiguous run when sorted. A window is repeated if its
        # row shares a run with the same other row in both sort orders.
        min_lead = np.full(num_rows, -1)
        max_lead = np.full(num_rows, -1)
        for lead in range(left_lcp.max() + 1):
            window_keys = (
                np.cumsum(left_lcp < lead) * (num_rows + 1)
                + np.cumsum(required_lead > lead)[right_rank]
            )
            order = np.argsort(window_keys, kind="stable")
            matches_next = np.diff(window_keys[order]) == 0
            repeated_rows = left_order[
                order[np.append(matches_next, False) | np.append(False, matches_next)]
            ]
            min_lead[repeated_rows[max_lead[repeated_rows] < 0]] = lead
            max_lead[repeated_rows] = lead

        anchor = batch["anchor"].to_numpy()
        starts = pa.record_batch(
            {
                "node": batch["node"],
                "first": anchor - max_lead,
                "last": anchor - min_lead,
            }
        )
        yield starts.filter(max_lead >= 0)


def _reverse_bytes(values: pa.Array) -> pa.Array:
    data, offsets = byte_view(values)
    return split_at_offsets(data[::-1], len(data) - offsets[::-1])[::-1]


def _sort_with_lcp(cores: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices by (core, value) and the longest common prefix (LCP) array, with -1 at each new core."""
    table = pa.table({"core": cores, "value": values})
    order = (
        pc.sort_indices(table, [("core", "ascending"), ("value", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )
    data, offsets = byte_view(values.take(order))
    lengths = np.diff(offsets)
    padded = np.zeros((len(order), lengths.max() + 1), np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(
        -1, np.where(np.diff(cores.to_numpy()[order]) == 0, lcp, -1)
    )
