"""Logical plan model: modules (keyed tables), links (joins), workflows and materialized views."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from joinwave.concurrency import run_concurrently
from joinwave.errors import SchemaError, WorkflowError
from joinwave.functions.columns import cols, require_columns
from joinwave.sources.scratch import MaterializedTable

JOIN_TYPES = ("inner", "left", "right", "full")


@dataclass(frozen=True, eq=False)
class Module:
    """A table with a declared key. The key is never null, but it need not be unique.

    ``count`` is the row count, if known.
    """

    name: str
    rows: DataFrame
    key: str
    count: int | None = None

    def __post_init__(self) -> None:
        require_columns(self.rows, [self.key], self.name)

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    @property
    def key_type(self) -> DataType:
        return self.rows.schema[self.key].dataType

    @property
    def modules(self) -> list[Module]:
        return [self]

    @property
    def links(self) -> list[Link]:
        return []

    def aliased(self, prefix: str) -> Module:
        """Return a copy with prefixed column names, for use in a self-join.

        The module name is preserved, so a changed key applies to both sides of the join.
        """
        aliased_df = self.rows.toDF(*[prefix + name for name in self.columns])
        return Module(self.name, aliased_df, prefix + self.key, self.count)

    def with_rows(self, table: MaterializedTable | DataFrame) -> Module:
        if isinstance(table, MaterializedTable):
            return Module(self.name, table.rows, self.key, table.count)
        return Module(self.name, table, self.key)


@dataclass(frozen=True, eq=False)
class Link:
    """A named equi-join of two inputs, each a module or another link.

    ``on`` lists the join keys as (left column, right column) pairs. Key and join column names must
    be unique across the link's modules.
    """

    name: str
    left: Module | Link
    right: Module | Link
    on: Sequence[tuple[str, str]]
    how: str = "inner"

    def __post_init__(self) -> None:
        if self.how not in JOIN_TYPES:
            raise WorkflowError(
                f"{self.name}: join type {self.how!r} is not one of {JOIN_TYPES}"
            )
        if not self.on:
            raise WorkflowError(
                f"{self.name}: a link needs at least one pair of columns"
            )
        require_unambiguous(self.left, self.left_columns)
        require_unambiguous(self.right, self.right_columns)
        require_unambiguous(self, [*self.keys, *self.join_columns])

    @property
    def left_columns(self) -> list[str]:
        return [left for left, _ in self.on]

    @property
    def right_columns(self) -> list[str]:
        return [right for _, right in self.on]

    @property
    def reversed_on(self) -> list[tuple[str, str]]:
        return [(right, left) for left, right in self.on]

    @property
    def columns(self) -> list[str]:
        return self.left.columns + self.right.columns

    @property
    def modules(self) -> list[Module]:
        return self.left.modules + self.right.modules

    @property
    def links(self) -> list[Link]:
        """This link and all upstream links, in dependency order."""
        return [*self.left.links, *self.right.links, self]

    @property
    def keys(self) -> list[str]:
        return [module.key for module in self.modules]

    @property
    def join_columns(self) -> list[str]:
        """The join columns of this link and all upstream links."""
        return [name for link in self.links for pair in link.on for name in pair]

    def mirrored(self) -> Link:
        """Return the equivalent join with the left and right inputs swapped."""
        how = {"left": "right", "right": "left"}.get(self.how, self.how)
        return Link(self.name, self.right, self.left, self.reversed_on, how)


Input = Module | Link


class Workflow:
    """A join DAG with one or more output links, which may share inputs or be independent."""

    def __init__(self, *outputs: Link) -> None:
        if not outputs:
            raise WorkflowError("a workflow needs at least one link")
        self.links = list(
            dict.fromkeys(link for output in outputs for link in output.links)
        )
        inputs = {side for link in self.links for side in (link.left, link.right)}
        self.outputs = [link for link in self.links if link not in inputs]
        self.modules = list(
            dict.fromkeys(module for link in self.outputs for module in link.modules)
        )

    @property
    def spark(self) -> SparkSession:
        return self.modules[0].rows.sparkSession

    @property
    def module_names(self) -> list[str]:
        return list(self.modules_by_name)

    @property
    def modules_by_name(self) -> dict[str, Module]:
        """Modules indexed by name, using the first occurrence of a self-joined module."""
        by_name: dict[str, Module] = {}
        for module in self.modules:
            by_name.setdefault(module.name, module)
        return by_name

    def key_columns(self, module: Module) -> list[str]:
        """Return the module's key, followed by its other join columns in schema order."""
        join_columns = {
            name
            for link in self.outputs
            if module in link.modules
            for name in link.join_columns
        }
        return [
            module.key,
            *[
                name
                for name in module.columns
                if name in join_columns and name != module.key
            ],
        ]

    def key_projection(self, module: Module) -> DataFrame:
        """Select only the module's key and join columns."""
        columns = self.key_columns(module)
        return (
            module.rows
            if columns == module.columns
            else module.rows.select(cols(columns))
        )

    def with_rows(
        self,
        get_rows: Callable[[Module], MaterializedTable | DataFrame],
        concurrently: bool = False,
    ) -> Workflow:
        """Return a copy with each module's rows replaced by ``get_rows(module)``.

        Set ``concurrently`` to run any Spark jobs that ``get_rows`` triggers in parallel.
        """
        tables = (
            run_concurrently(self.spark, get_rows, self.modules)
            if concurrently
            else map(get_rows, self.modules)
        )
        return self.with_modules(map(Module.with_rows, self.modules, tables))

    def with_modules(self, new_modules: Iterable[Module]) -> Workflow:
        """Return a copy that joins ``new_modules``, given in the same order as ``self.modules``."""
        replacements: dict[Input, Input] = dict(zip(self.modules, new_modules))
        for link in self.links:
            replacements[link] = replace(
                link, left=replacements[link.left], right=replacements[link.right]
            )
        return Workflow(*[replacements[link] for link in self.outputs])


class View:
    """A materialized view: a link and its stored, possibly stale, result.

    ``columns`` lists the target output columns and defaults to the stored columns.
    """

    def __init__(
        self, link: Link, stored: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        self.link = link
        self.name = link.name
        self.stored = stored
        self.columns = list(columns or stored.columns)
        require_columns(stored, link.keys, f"the stored view {link.name}")
        require_unambiguous(link, self.columns)
        missing_keys = [key for key in link.keys if key not in self.columns]
        if missing_keys:
            raise SchemaError(
                f"{link.name} must keep its key column(s): {', '.join(missing_keys)}"
            )


def require_unambiguous(source: Input, column_names: Iterable[str]) -> None:
    """Raise a ``SchemaError`` unless each column belongs to exactly one module of ``source``."""
    columns = source.columns
    for name in column_names:
        if name not in columns:
            raise SchemaError(f"{source.name} lacks column {name}")
        if columns.count(name) > 1:
            raise SchemaError(
                f"{source.name} has more than one column {name}; use Module.aliased"
            )
