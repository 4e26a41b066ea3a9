"""Pure-Python reference implementations of joins and propagation, with random tables to test Spark against.

One random scenario holds many independent cases, distinguished by a prefix on every value, so a
single Spark run checks them all. The tables have null, dangling and self-referencing foreign keys,
duplicate rows and duplicate keys.
"""

import random
from collections import defaultdict
from dataclasses import dataclass

from joinwave import KeySet, Link, Module, Workflow
from tests.helpers import make_key_set, table

MODULE_NAMES = "abcd"


def columns(name: str) -> list[str]:
    """Return a module's column names: the key, two foreign keys or categories, and a payload."""
    return [f"{name}_{suffix}" for suffix in ("id", "x", "y", "value")]


@dataclass(frozen=True)
class Join:
    """A join specification over module names. ``on`` has the form ``a_x=b_id a_y=b_y``."""

    name: str
    left: "Join | str"
    right: "Join | str"
    on: str
    how: str = "inner"

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return [tuple(pair.split("=")) for pair in self.on.split()]


def module_names(tree: Join | str) -> list[str]:
    return (
        [tree]
        if isinstance(tree, str)
        else module_names(tree.left) + module_names(tree.right)
    )


def all_columns(tree: Join | str) -> list[str]:
    return [column for name in module_names(tree) for column in columns(name)]


JOIN_TREES = {
    "left_deep": Join(
        "abc", Join("ab", "a", "b", "a_x=b_id", "full"), "c", "a_id=c_x", "left"
    ),
    "network": Join(
        "abc", "a", Join("bc", "b", "c", "b_x=c_id", "inner"), "a_id=b_y", "right"
    ),
    "bushy": Join(
        "abcd",
        Join("ab", "a", "b", "a_x=b_id", "right"),
        Join("cd", "c", "d", "c_id=d_x c_y=d_y", "left"),
        "a_id=c_x",
        "full",
    ),
    "star": Join(
        "abc", Join("ab", "a", "b", "a_id=b_x", "left"), "c", "a_id=c_x", "inner"
    ),
    "many_to_many": Join(
        "abc", Join("ab", "a", "b", "a_y=b_y", "left"), "c", "a_id=c_x", "full"
    ),
    "across_modules": Join(
        "abc", Join("ab", "a", "b", "a_id=b_x", "full"), "c", "a_id=c_x b_y=c_y", "full"
    ),
}


def join_rows(left: list[dict], right: list[dict], join_keys, how: str) -> list[dict]:
    """Hash join two lists of rows, treating missing columns as null."""
    index = defaultdict(list)
    for position, row in enumerate(right):
        index[tuple(row.get(column) for _, column in join_keys)].append(position)
    joined, matched_right = [], set()
    for row in left:
        key = tuple(row.get(column) for column, _ in join_keys)
        matches = [] if None in key else index[key]
        matched_right.update(matches)
        joined += [row | right[position] for position in matches]
        if not matches and how in ("left", "full"):
            joined.append(row)
    if how in ("right", "full"):
        joined += [
            row for position, row in enumerate(right) if position not in matched_right
        ]
    return joined


def evaluate(tree: Join | str, tables: dict, how: str | None = None) -> list[dict]:
    if isinstance(tree, str):
        return tables[tree]
    return join_rows(
        evaluate(tree.left, tables, how),
        evaluate(tree.right, tables, how),
        tree.pairs,
        how or tree.how,
    )


def as_tuples(rows: list[dict], column_names: list[str]) -> list[tuple]:
    return [tuple(row.get(name) for name in column_names) for row in rows]


def get_row_keys(row: dict) -> set[tuple[str, str]]:
    return {
        (name, row[f"{name}_id"])
        for name in MODULE_NAMES
        if row.get(f"{name}_id") is not None
    }


def with_key_only_rows(tables: dict, seeds: set) -> dict:
    existing_keys = {
        key for rows in tables.values() for row in rows for key in get_row_keys(row)
    }
    return {
        name: rows
        + [
            {f"{name}_id": key}
            for module, key in seeds - existing_keys
            if module == name
        ]
        for name, rows in tables.items()
    }


def compute_delta(
    tree: Join | str, tables: dict, keys: set, stored: dict
) -> list[dict]:
    """Return a module's rows with the given keys or, for a join, each side's delta left-joined to the full other side."""
    if isinstance(tree, str):
        return [
            row
            for row in with_key_only_rows(tables, keys)[tree]
            if get_row_keys(row) & keys
        ]

    def get_all_rows(side):
        if isinstance(side, str):
            return tables[side]
        return stored.get(side.name) or join_rows(
            get_all_rows(side.left), get_all_rows(side.right), side.pairs, "full"
        )

    swapped_pairs = [(right, left) for left, right in tree.pairs]
    return [
        *join_rows(
            compute_delta(tree.left, tables, keys, stored),
            get_all_rows(tree.right),
            tree.pairs,
            "left",
        ),
        *join_rows(
            compute_delta(tree.right, tables, keys, stored),
            get_all_rows(tree.left),
            swapped_pairs,
            "left",
        ),
    ]


def build_neighbour_graph(tree: Join, tables: dict, seeds: set, stored_rows=()) -> dict:
    graph = defaultdict(set)
    for row in [
        *evaluate(tree, with_key_only_rows(tables, seeds), "full"),
        *stored_rows,
    ]:
        for key in get_row_keys(row):
            graph[key] |= get_row_keys(row)
    return graph


def compute_distances(graph: dict, seeds: set) -> dict:
    """Return each reachable key's distance from the nearest seed, using breadth-first search."""
    distances, frontier, depth = {}, set(seeds), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            neighbour for key in frontier for neighbour in graph[key]
        } - distances.keys()
        depth += 1
    return distances


class RandomScenario:
    """Random tables before (``old``) and after (``new``) some changes, with the changed keys in ``seeds``."""

    def __init__(self, tree: Join, num_cases: int = 150, seed: int = 0) -> None:
        self.tree = tree
        self.old = {name: [] for name in module_names(tree)}
        self.new = {name: [] for name in module_names(tree)}
        self.seeds = set()
        self._random = random.Random(seed)
        for case in range(num_cases):
            for name in module_names(tree):
                self._add_case(name, case)

    def link(self, spark, tables: dict | None = None) -> Link:
        """Build the join tree over Spark DataFrames, using the ``new`` tables by default."""

        def build(tree):
            if isinstance(tree, str):
                return Module(
                    tree,
                    make_string_table(spark, (tables or self.new)[tree], columns(tree)),
                    f"{tree}_id",
                )
            return Link(
                tree.name, build(tree.left), build(tree.right), tree.pairs, tree.how
            )

        return build(self.tree)

    def workflow(self, spark) -> Workflow:
        return Workflow(self.link(spark))

    def seed_set(self, spark) -> KeySet:
        return make_key_set(
            spark,
            **{
                name: [key for module, key in self.seeds if module == name]
                for name in self.new
            },
        )

    def _add_case(self, name: str, case: int) -> None:
        rows = [
            self._row(name, case, f"{case}.{number}")
            for number in self._random.sample(range(6), 4)
        ]
        if self._random.random() < 0.2:
            rows.append(rows[0])
        if self._random.random() < 0.3:
            rows.append(self._row(name, case, rows[1][f"{name}_id"]))
        self.old[name] += rows
        if self._random.random() < 0.35:
            key = f"{case}.{self._random.randrange(6)}"
            self.seeds.add((name, key))
            rows = [row for row in rows if row[f"{name}_id"] != key]
            rows += [
                self._row(name, case, key)
                for _ in range(self._random.choice([0, 1, 1, 2]))
            ]
        self.new[name] += rows

    def _row(self, name: str, case: int, key: str) -> dict:
        def sample_value(cardinality: int) -> str | None:
            return (
                None
                if self._random.random() < 0.15
                else f"{case}.{self._random.randrange(cardinality)}"
            )

        return dict(
            zip(
                columns(name),
                [key, sample_value(6), sample_value(3), sample_value(100)],
            )
        )


def make_string_table(spark, rows: list[dict], column_names: list[str]):
    return table(
        spark,
        ", ".join(f"{name} string" for name in column_names),
        as_tuples(rows, column_names),
    )
