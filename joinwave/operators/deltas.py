"""Delta computation: the rows of a module or link that are directly affected by a set of keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from joinwave.concurrency import run_concurrently
from joinwave.functions.columns import (
    col,
    cols,
    equi_join_condition,
    all_not_null,
    numbered_names,
    alias_columns,
    require_columns,
)
from joinwave.operators.joins import (
    ColumnPairs,
    anti_join,
    filter_source_columns,
    equi_join,
    semi_join,
)
from joinwave.operators.keysets import KeySet, extract_keys
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Input, Link, Module, Workflow
from joinwave.sources.scratch import (
    MaterializedTable,
    materialize,
    as_dataframe,
    write_scratch,
)

LeftJoin = Callable[[MaterializedTable | DataFrame, DataFrame, ColumnPairs], DataFrame]

# The right-side table of a left join, and its (delta column, table column) join key pairs.
JoinStep = tuple[DataFrame, ColumnPairs]


def semi_join_reduce(
    table: DataFrame, delta: DataFrame, on: ColumnPairs
) -> MaterializedTable:
    """Filter a large table to the rows that match ``delta``; ``on`` holds (delta column, table column) pairs.

    If the delta's distinct join keys can be broadcast, the table is scanned once and is not
    shuffled.
    """
    delta_columns, table_columns = zip(*on)
    join_keys = delta.filter(all_not_null(delta_columns)).select(
        alias_columns(delta_columns, numbered_names("value", len(on)))
    )
    return materialize(semi_join(table, table_columns, join_keys.distinct()))


def delta_join(
    delta: MaterializedTable | DataFrame,
    table: DataFrame,
    on: ColumnPairs,
    how: str = "left",
) -> DataFrame:
    """Join a delta to a full table, keeping unmatched delta rows unless ``how`` is inner.

    Spark cannot broadcast the preserved side of an outer join and would shuffle the full table.
    To avoid that, a small delta is broadcast in an inner join and its unmatched rows are appended
    afterwards. For a large delta, the table is first reduced with a semi join.
    """
    delta_table = delta if isinstance(delta, MaterializedTable) else materialize(delta)
    if delta_table.is_small:
        matched = delta_table.for_join().join(table, equi_join_condition(on))
        if how == "inner":
            return matched
        matched = write_scratch(matched)
        delta_columns = [name for name, _ in on]
        # The matched keys are a subset of the delta's, so its measured size is an upper bound.
        matched_keys = replace(
            delta_table, rows=matched.select(*map(col, delta_columns)).distinct()
        )
        return aligned_union(
            matched, anti_join(delta_table.rows, delta_columns, matched_keys)
        )
    reduced_table = semi_join_reduce(table, delta_table.rows, on)
    if reduced_table.is_small:
        return delta_table.rows.join(
            reduced_table.for_join(), equi_join_condition(on), how
        )
    return equi_join(delta_table.rows, reduced_table.rows, on, how)


def lookup_changed_rows(
    changed_keys: MaterializedTable | DataFrame,
    table: DataFrame,
    key: str,
    table_key: str | None = None,
) -> DataFrame:
    """Left-join changed keys to a table. Keys missing from the table are kept, with nulls.

    The columns of ``changed_keys`` come first and take precedence over table columns of the same name.
    """
    lookup_columns = [
        name for name in table.columns if name not in as_dataframe(changed_keys).columns
    ]
    lookup = table.select(
        col(table_key or key).alias("_table_key"), *cols(lookup_columns)
    )
    return delta_join(changed_keys, lookup, [(key, "_table_key")]).drop("_table_key")


def module_delta(
    module: Module, keys: KeySet, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a module's rows for the given keys, plus a key-only row for each missing key."""
    rows = (
        module.rows
        if columns is None
        else module.rows.select(cols([module.key, *columns]))
    )
    return lookup_changed_rows(keys.of(module), rows, module.key)


class LinkDeltas:
    """Propagates module deltas up through a workflow's links.

    A link's delta is the union of each input's delta left-joined to the full other input. The
    declared join type is ignored so that unmatched changed rows are preserved. A link's full result
    is its table in ``stored`` if present, and otherwise the full outer join of its inputs.
    Only key and join columns are included, and a row found in both directions appears twice.
    """

    def __init__(
        self,
        workflow: Workflow,
        stored: Mapping[str, DataFrame] | None = None,
        left_join: LeftJoin = delta_join,
    ) -> None:
        self._workflow = workflow
        self.left_join = left_join
        self._stored = stored_key_columns(workflow, stored or {})

    def of_keys(self, keys: KeySet) -> dict[Link, DataFrame]:
        """Compute the delta of every link from the changed keys."""

        def compute_module_delta(module: Module) -> DataFrame:
            rows = self._workflow.key_projection(module).withColumnRenamed(
                module.key, "_table_key"
            )
            return self.left_join(
                keys.of(module), rows, [(module.key, "_table_key")]
            ).drop("_table_key")

        spark = self._workflow.spark
        modules = self._workflow.modules
        deltas: dict[Input, DataFrame] = dict(
            zip(modules, run_concurrently(spark, compute_module_delta, modules))
        )
        for link in self._workflow.links:
            directions = (deltas[link.left], link.right, link.on), (
                deltas[link.right],
                link.left,
                link.reversed_on,
            )
            deltas[link] = aligned_union(
                *run_concurrently(
                    spark, lambda direction: self._extend(*direction), directions
                )
            )
        return {link: deltas[link] for link in self._workflow.links}

    def steps(self, module: Module, ancestor: Input) -> list[JoinStep]:
        """Return the left joins that propagate a module's delta to an ancestor in the join tree."""
        if ancestor is module:
            return []
        link = ancestor if module in ancestor.left.modules else ancestor.mirrored()
        return self.steps(module, link.left) + self._steps_into(link.right, link.on)

    def _extend(self, delta: DataFrame, target: Input, on: ColumnPairs) -> DataFrame:
        for table, column_pairs in self._steps_into(target, on):
            delta = self.left_join(delta, table, column_pairs)
        return delta

    def _steps_into(self, target: Input, on: ColumnPairs) -> list[JoinStep]:
        """Return the steps that left-join a delta to the full result of ``target``."""
        if isinstance(target, Link) and target.name not in self._stored:
            # Joining to one input of a link and then to the other yields the matching rows of
            # its full outer join without computing that join.
            target_columns = [name for _, name in on]
            if filter_source_columns(target.left, target_columns) == target_columns:
                return self._steps_into(target.left, on) + self._steps_into(
                    target.right, target.on
                )
            if filter_source_columns(target.right, target_columns) == target_columns:
                return self._steps_into(target.right, on) + self._steps_into(
                    target.left, target.reversed_on
                )
        return [(self._whole(target), on)]

    def _whole(self, source: Input) -> DataFrame:
        if isinstance(source, Module):
            return self._workflow.key_projection(source)
        if source.name in self._stored:
            return self._stored[source.name]
        return equi_join(
            self._whole(source.left), self._whole(source.right), source.on, "full"
        )


def stored_key_columns(
    workflow: Workflow, stored: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Project the stored results of a workflow's links to their key and join columns.

    Each must contain its modules' keys and the join columns of downstream links; its own are optional.
    """
    projections = {}
    for link in workflow.links:
        if (table := stored.get(link.name)) is not None:
            downstream_links = [
                other
                for other in workflow.links
                if other is not link and link in other.links
            ]
            downstream_columns = filter_source_columns(
                link,
                [
                    name
                    for other in downstream_links
                    for pair in other.on
                    for name in pair
                ],
            )
            require_columns(table, [*link.keys, *downstream_columns], link.name)
            key_columns = [
                name for module in link.modules for name in workflow.key_columns(module)
            ]
            projections[link.name] = table.select(
                cols(name for name in key_columns if name in table.columns)
            )
    return projections


def propagate_once(
    workflow: Workflow, keys: KeySet, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return ``module`` and ``pk`` for the given keys and every key that shares a joined row with one."""
    deltas = LinkDeltas(workflow, stored).of_keys(keys)
    return aligned_union(
        *[extract_keys(deltas[link], link.modules) for link in workflow.outputs]
    ).distinct()
