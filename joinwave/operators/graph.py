"""Traversal algorithms for graphs with string node IDs and edges stored as rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from joinwave.functions.columns import text_literal
from joinwave.operators.bloom import BloomFilter
from joinwave.operators.joins import lookup_join, aggregate_by_join_key
from joinwave.operators.skew import HotValues
from joinwave.sources.scratch import (
    MaterializedTable,
    Writer,
    materialize,
    write_scratch,
)

# Number of rounds batched into one Spark query when the graph fits in a single task.
_ROUNDS_PER_QUERY = 6

# After this many rounds ``find_reachable_nodes`` switches to contraction, which halves long paths.
_ROUNDS_BEFORE_CONTRACTION = 18

# For a large frontier, Bloom-filter the graph if it has more than this many rows per frontier node.
_FILTER_ROWS_THRESHOLD = 8

# Prefix of relay nodes: intermediate nodes that are traversed without ending the current round.
RELAY_PREFIX = "~"


class BreadthFirstSearch:
    """A breadth-first search that expands each node at most once.

    ``graph`` has any number of rows per ``node``, each with a ``neighbours`` array whose nulls are
    ignored. The join strategy minimizes data movement: a small graph is joined for several rounds per
    query, and broadcast only if ``is_light``. For a large graph, a small frontier is broadcast, while a
    large frontier prefilters the graph with a Bloom filter so that only candidate rows are shuffled. Once
    a frontier covers much of the graph, or is too large for a Bloom filter, the graph is partitioned by
    node with hot nodes salted, and from then on only frontiers are shuffled.

    ``found`` initially holds one table per completed round, with ``node`` and ``found_round``. If the
    tables also have ``via`` and ``origin``, each new node records its smallest predecessor and that
    predecessor's origin. In an undirected (``mutual``) graph no edge leads back more than one round, so
    earlier rounds are not reread. A round may traverse up to ``relays`` relay nodes, which are never output.
    """

    def __init__(
        self,
        graph: MaterializedTable,
        found: Sequence[MaterializedTable],
        mutual: bool = True,
        relays: int = 0,
    ) -> None:
        self.found = list(found)
        self.last_round = len(found) - 1
        self.finished = not found[-1].count
        self._graph = graph
        self._mutual = mutual
        self._relays = relays
        self._traced = "origin" in found[0].rows.columns
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> BreadthFirstSearch:
        return self

    def __exit__(self, *_: object) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def advance(
        self, at_most: int | None = None, write: Writer = write_scratch
    ) -> None:
        """Run one or more rounds and append a table of the newly discovered nodes to ``found``."""
        num_rounds = (
            min(at_most or _ROUNDS_PER_QUERY, _ROUNDS_PER_QUERY)
            if self._graph.is_small
            else 1
        )
        nodes = MaterializedTable.union(
            self.found[-2:] if self._mutual else self.found
        ).rows
        for current_round in range(self.last_round, self.last_round + num_rounds):
            nodes = self._earliest(
                self._with_neighbours(nodes, current_round, self.found[-1])
            )
            for _ in range(self._relays):
                nodes = self._earliest(
                    self._with_neighbours(
                        nodes, current_round, nodes.filter(_is_relay("node"))
                    )
                )
            nodes = nodes.filter(f"NOT {_is_relay('node')}") if self._relays else nodes

        observation = Observation()
        new_nodes = nodes.filter(f"found_round > {self.last_round}")
        self.found.append(
            materialize(
                new_nodes.observe(observation, F.expr("max(found_round) AS deepest")),
                write,
            )
        )
        max_round = observation.get["deepest"] or self.last_round
        self.finished = max_round < self.last_round + num_rounds
        self.last_round = max_round + 1 if self.finished else max_round

    def _with_neighbours(
        self,
        nodes: DataFrame,
        current_round: int,
        frontier: MaterializedTable | DataFrame,
    ) -> DataFrame:
        """Return ``nodes`` plus a row per neighbour of ``frontier``, a subset of the nodes in ``current_round``."""
        if self._graph.is_small:
            # A single join that preserves ``nodes`` keeps the plan size linear in the number of rounds.
            # They are grouped by node anyway, so a broadcast would not save them a shuffle.
            graph = self._graph.for_join(partner_size=0).withColumnRenamed(
                "node", "source"
            )
            joined = nodes.join(
                graph,
                F.expr(f"node = source AND found_round = {current_round}"),
                "left",
            )
            reached_expr = (
                "explode(array_append(coalesce(neighbours, array()), NULL)) AS reached"
            )
            return self._arrivals(joined.selectExpr("*", reached_expr))
        joined = self._join_large_graph(
            frontier
            if isinstance(frontier, MaterializedTable)
            else materialize(frontier)
        )
        return nodes.unionByName(
            self._arrivals(joined.selectExpr("*", "explode(neighbours) AS reached"))
        )

    def _arrivals(self, hops: DataFrame) -> DataFrame:
        """Build a row for each ``reached`` node, keeping the source node's row where ``reached`` is null."""
        round_increment = f"if(reached IS NULL OR {_is_relay('reached')}, 0, 1)"
        columns = [
            "coalesce(reached, node) AS node",
            f"found_round + {round_increment} AS found_round",
        ]
        path_columns = (
            [f"if(reached IS NULL OR {_is_relay('node')}, via, node) AS via", "origin"]
            if self._traced
            else []
        )
        return hops.selectExpr(*columns, *path_columns)

    def _earliest(self, visits: DataFrame) -> DataFrame:
        if not self._traced:
            return visits.groupBy("node").agg(F.expr("min(found_round) AS found_round"))
        earliest = visits.groupBy("node").agg(
            F.expr("min(struct(found_round, via, origin)) AS best")
        )
        return earliest.select("node", "best.*")

    def _join_large_graph(self, frontier: MaterializedTable) -> DataFrame:
        if frontier.is_small:
            return self._graph.rows.join(frontier.for_join(), "node")
        nodes = (
            self._busy.replicate(frontier.rows, ["node"], "salt")
            if self._busy
            else frontier.rows
        )
        return self._rows_for(frontier).join(nodes, self._layout)

    def _rows_for(self, frontier: MaterializedTable) -> DataFrame:
        """Return a superset of the graph rows that match a large frontier, with hot nodes salted."""
        if self._partitioned is None:
            should_filter = self._graph.count > _FILTER_ROWS_THRESHOLD * frontier.count
            if should_filter and (
                bloom := BloomFilter.for_broadcast(frontier.transform(_nodes))
            ):
                return self._salted(bloom.candidates(self._graph.rows, ["node"]))
            self._partition()
        return self._partitioned

    @cached_property
    def _busy(self) -> HotValues | None:
        return HotValues.find(self._graph.rows, ["node"])

    @property
    def _layout(self) -> list[str]:
        return ["node", "salt"] if self._busy else ["node"]

    def _salted(self, df: DataFrame) -> DataFrame:
        return self._busy.scatter(df, ["node"], "salt") if self._busy else df

    def _partition(self) -> None:
        """Repartition the graph by node and persist it. Lost blocks are recomputed from the materialized table."""
        salted = self._salted(self._graph.rows)
        partition_columns = self._layout
        num_partitions = int(
            salted.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = salted.repartition(
            num_partitions, *partition_columns
        ).sortWithinPartitions(*partition_columns)
        self._partitioned = partitioned.persist(StorageLevel.DISK_ONLY)
        # Spark only knows a cached DataFrame's partitioning once the cache is populated.
        self._partitioned.count()


def find_reachable_nodes(edges: MaterializedTable, source: str) -> MaterializedTable:
    """Return the nodes reachable from ``source``, the smallest node, over undirected ``edges`` (``high``, ``low``)."""
    is_source_edge = f"low = {text_literal(source)}"
    frontier = edges.rows.filter(is_source_edge).selectExpr(
        "high AS node", "0 AS found_round"
    )
    adjacency_expr = (
        "stack(2, high, array(low), low, array(high)) AS (node, neighbours)"
    )
    graph = MaterializedTable(
        edges.rows.filter(f"NOT {is_source_edge}").selectExpr(adjacency_expr),
        2 * edges.count,
        2 * edges.size,
    )

    with BreadthFirstSearch(
        graph,
        [replace(edges, rows=frontier) if graph.is_small else materialize(frontier)],
    ) as search:
        while not search.finished and search.last_round < _ROUNDS_BEFORE_CONTRACTION:
            search.advance()
    if search.finished:
        return MaterializedTable.union(search.found).transform(_nodes)
    return materialize(
        find_component_leaders(edges).filter(F.col("leader") == source).select("node")
    )


def find_component_leaders(edges: MaterializedTable | DataFrame) -> DataFrame:
    """Map each non-leader ``node`` to its ``leader``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` (the larger node) and ``low``. Edges are rewired until each
    component is a star, in a number of iterations logarithmic in the component size
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = edges if isinstance(edges, MaterializedTable) else materialize(edges)
    while True:
        observation = Observation()
        rewired = _small_star(_large_star(edges))
        edges = materialize(
            rewired.observe(observation, F.count_if("moved").alias("moved"))
        )
        if not observation.get["moved"]:
            return edges.rows.select(
                F.col("high").alias("node"), F.col("low").alias("leader")
            )


def _nodes(found: DataFrame) -> DataFrame:
    return found.select("node")


def _is_relay(column: str) -> str:
    return f"startswith({column}, '{RELAY_PREFIX}')"


def _with_smallest_neighbour(edges: MaterializedTable, endpoint: str) -> DataFrame:
    """Add ``smallest``, the minimum of ``endpoint``'s smaller neighbours, to each edge. Hot nodes are salted."""
    min_neighbours = edges.transform(
        lambda df: aggregate_by_join_key(
            df, ["high"], ["centre"], F.expr("min(low) AS smallest")
        )
    )
    return lookup_join(edges, min_neighbours, [(endpoint, "centre")], "left")


def _large_star(edges: MaterializedTable) -> MaterializedTable:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = _with_smallest_neighbour(edges, "low")
    rewired = joined.selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )
    # The result is read several times, and recomputing it is only cheap with a broadcast join.
    return replace(edges, rows=rewired) if edges.is_light else materialize(rewired)


def _small_star(edges: MaterializedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired = _with_smallest_neighbour(edges, "high").selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
