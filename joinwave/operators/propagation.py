"""Round-based (breadth-first) propagation, for when a key's distance from a change matters.

Round 0 contains the seeds. Each later round finds the unvisited keys that share a joined row with a
key from the previous round. If only the final keys are needed, ``affected_keys`` is cheaper.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinwave.errors import ConfigurationError, MaxRoundsExceededError
from joinwave.functions.nodes import NodeCodec
from joinwave.operators.graph import BreadthFirstSearch
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union
from joinwave.operators.neighbours import (
    KeyProjections,
    to_adjacency_list,
    count_many_to_many_links,
    build_neighbour_rows,
)
from joinwave.plans.model import Workflow
from joinwave.sources.scratch import MaterializedTable, materialize, scratch_scope
from joinwave.sources.store import ResultStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PropagationResult:
    """The result of a completed propagation. ``last_round`` is the first round after round 0 with no new keys.

    ``keys`` has columns ``module``, ``pk`` and ``found_round``. With tracing, it also has ``via_module``
    and ``via_pk``, the key's smallest predecessor in the previous round, and ``seed_module``
    and ``seed_pk``, the seed at which that path starts.
    """

    keys: DataFrame
    modules: Sequence[str]
    last_round: int

    def growth(self) -> DataFrame:
        """Return each module's key count before and after each round, and whether it grew."""
        round_spine_df = self.keys.sparkSession.range(
            self.last_round + 1, numPartitions=1
        ).select(
            F.col("id").cast("int").alias("found_round"),
            F.explode(F.lit(list(self.modules))).alias("module"),
        )
        grouped_keys = aligned_union(self.keys, round_spine_df).groupBy(
            "found_round", "module"
        )
        running_total = F.sum("found").over(
            Window.partitionBy("module").orderBy("found_round")
        )
        growth_df = grouped_keys.agg(F.count("pk").alias("found")).select(
            F.col("found_round").alias("round_no"),
            "module",
            (running_total - F.col("found")).alias("old_count"),
            running_total.alias("new_count"),
            (F.col("found") > 0).alias("grew"),
        )
        return growth_df.filter("round_no > 0")


def propagate(
    workflow: Workflow,
    seeds: KeySet,
    *,
    stored: Mapping[str, DataFrame] | None = None,
    trace: bool = False,
    max_rounds: int | None = None,
    progress: ResultStore | None = None,
    reach: KeyProjections | None = None,
) -> PropagationResult:
    """Propagate from the seeds until a round finds no new keys.

    ``stored`` provides stored results to use, even if stale, wherever a link is joined as a whole.
    If round ``max_rounds`` still finds keys, ``MaxRoundsExceededError`` is raised instead of returning
    a partial result. With ``progress``, each completed round is checkpointed to that store and a later
    call resumes from the last one, using the first call's snapshot of the joined keys. Resuming requires
    the same seeds, so set an end on their time window if the change logs are still growing. Callers that
    need the seeds' key projections afterwards can pass them as ``reach`` to avoid computing them twice.
    """
    codec = NodeCodec(workflow.module_names)
    checkpoint = progress and _PropagationCheckpoint(
        progress, _signature(workflow, seeds, stored, trace)
    )
    with scratch_scope(seeds.rows.sparkSession) as write_result:
        if checkpoint and checkpoint.has_begun():
            graph, frontiers = checkpoint.load()
        else:
            neighbours_df = build_neighbour_rows(
                reach or KeyProjections.of(workflow, seeds, stored or {}), seeds
            )
            initial_frontier = _build_initial_frontier(
                seeds.whole(workflow.module_names), codec, trace
            )
            graph, frontiers = (
                checkpoint.begin(neighbours_df, initial_frontier.rows)
                if checkpoint
                else (materialize(neighbours_df), [initial_frontier])
            )

        with BreadthFirstSearch(
            to_adjacency_list(graph),
            frontiers,
            mutual=not stored,
            relays=count_many_to_many_links(workflow),
        ) as search:
            while not search.finished:
                if max_rounds is not None and search.last_round >= max_rounds:
                    raise MaxRoundsExceededError(
                        f"propagation was still finding keys in round {search.last_round}"
                    )
                if checkpoint:
                    checkpoint.advance(search)
                else:
                    search.advance(
                        at_most=max_rounds and max_rounds - search.last_round,
                        write=write_result,
                    )
                logger.info(
                    "%d more keys found by round %d",
                    search.found[-1].count,
                    search.last_round,
                )

    trace_columns = (
        [*codec.decode("via", "via_"), *codec.decode("origin", "seed_")]
        if trace
        else []
    )
    keys_df = MaterializedTable.union(search.found).rows.select(
        *codec.decode(), "found_round", *trace_columns
    )
    return PropagationResult(keys_df, workflow.module_names, max(1, search.last_round))


class _PropagationCheckpoint:
    """Search state saved in a result store, one version per round, so partially written rounds are ignored."""

    def __init__(self, store: ResultStore, signature: dict) -> None:
        self._store = store
        self._signature = signature

    def has_begun(self) -> bool:
        return "rounds" in self._store.latest().state

    def begin(
        self, neighbours_df: DataFrame, seeds_df: DataFrame
    ) -> tuple[MaterializedTable, list[MaterializedTable]]:
        with self._store.next_version() as draft:
            graph = materialize(neighbours_df, partial(draft.replace, "neighbours"))
            seeds = materialize(seeds_df, partial(draft.append, "keys", partition="0"))
            draft.state.update(
                signature=self._signature,
                graph=[graph.count, graph.size],
                rounds=[[seeds.count, seeds.size]],
            )
        return graph, [seeds]

    def load(self) -> tuple[MaterializedTable, list[MaterializedTable]]:
        snapshot = self._store.latest()
        if snapshot.state["signature"] != self._signature:
            raise ConfigurationError(
                f"{self._store.root.path} holds the progress of a different propagation"
            )
        frontiers = [
            MaterializedTable(snapshot.read("keys", [str(round_number)]), count, size)
            for round_number, (count, size) in enumerate(snapshot.state["rounds"])
        ]
        return (
            MaterializedTable(snapshot.read("neighbours"), *snapshot.state["graph"]),
            frontiers,
        )

    def advance(self, search: BreadthFirstSearch) -> None:
        with self._store.next_version() as draft:
            search.advance(
                at_most=1,
                write=partial(
                    draft.append, "keys", partition=str(search.last_round + 1)
                ),
            )
            draft.state["rounds"].append(
                [search.found[-1].count, search.found[-1].size]
            )


def _signature(
    workflow: Workflow,
    seeds: KeySet,
    stored: Mapping[str, DataFrame] | None,
    trace: bool,
) -> dict:
    """Return a fingerprint of the inputs that must match to resume from a checkpoint."""
    return {
        "links": [
            [link.left.name, link.right.name, link.left_columns, link.right_columns]
            for link in workflow.links
        ],
        "seeds": seeds.rows.selectExpr("bit_xor(xxhash64(module, pk))").first()[0],
        "stored": sorted(stored or {}),
        "trace": trace,
    }


def _build_initial_frontier(
    seeds: MaterializedTable, codec: NodeCodec, trace: bool
) -> MaterializedTable:
    columns = [codec.encode().alias("node"), F.lit(0).alias("found_round")]
    if trace:
        columns += [
            F.lit(None).cast("string").alias("via"),
            codec.encode().alias("origin"),
        ]
    return MaterializedTable(
        seeds.rows.select(columns), seeds.count, seeds.size * (2 if trace else 1)
    )
