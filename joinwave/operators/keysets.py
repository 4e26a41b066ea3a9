"""Key sets spanning multiple modules, stored as rows of ``module`` and ``pk`` (the key as a string)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from joinwave.functions.columns import cols, quote_identifier, text_literal
from joinwave.functions.nodes import NodeCodec
from joinwave.operators.joins import anti_join, mark_any_join, mark_join, semi_join
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Module, Workflow
from joinwave.sources.scratch import (
    MaterializedTable,
    Writer,
    coalesce_if_tiny,
    write_scratch,
)

# Per-key broadcast overhead, in addition to the key string itself.
_KEY_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class KeySet:
    """Distinct keys, materialized once, with counts and sizes per module.

    Materializing snapshots a batch of changes, so every step of a job sees the same keys even if
    more rows are appended to a change log while it runs.
    """

    rows: DataFrame
    counts: Mapping[str, int]
    sizes: Mapping[str, int]

    @classmethod
    def pin(
        cls,
        keys_df: DataFrame,
        module_names: Iterable[str],
        writer: Writer = write_scratch,
    ) -> KeySet:
        """Materialize the distinct non-null keys in ``keys_df`` for the given modules."""
        unique_names = list(dict.fromkeys(module_names))
        literals = [text_literal(name) for name in unique_names]
        keys_df = keys_df.filter(
            f"module IN ({', '.join(literals)}) AND pk IS NOT NULL"
        )
        keys_df = keys_df.selectExpr("module", "CAST(pk AS string) AS pk").distinct()
        metric_exprs = [
            F.expr(
                f"coalesce(sum(if(module = {literal}, {amount}, 0)), 0) AS {metric}_{index}"
            )
            for index, literal in enumerate(literals)
            for metric, amount in (
                ("count", "1"),
                ("size", f"octet_length(pk) + {_KEY_OVERHEAD_BYTES}"),
            )
        ]
        observation = Observation()
        materialized_df = writer(keys_df.observe(observation, *metric_exprs))
        metrics = observation.get
        counts = {
            name: metrics[f"count_{index}"] for index, name in enumerate(unique_names)
        }
        sizes = {
            name: metrics[f"size_{index}"] for index, name in enumerate(unique_names)
        }
        return cls(
            coalesce_if_tiny(materialized_df, sum(sizes.values())), counts, sizes
        )

    def whole(self, module_names: Iterable[str]) -> MaterializedTable:
        """Return the ``module`` and ``pk`` rows for the given modules."""
        unique_names = set(module_names)
        return MaterializedTable(
            self.rows.filter(
                f"module IN ({', '.join(map(text_literal, sorted(unique_names)))})"
            ),
            sum(self.counts.get(name, 0) for name in unique_names),
            sum(self.sizes.get(name, 0) for name in unique_names),
        )

    def of(self, module: Module) -> MaterializedTable:
        """Return one module's keys, using the name and type of its key column."""
        module_keys_df = self.rows.filter(f"module = {text_literal(module.name)}")
        typed_keys_df = module_keys_df.selectExpr(
            f"try_cast(pk AS {module.key_type.simpleString()}) AS {quote_identifier(module.key)}"
        )
        return MaterializedTable(
            typed_keys_df,
            self.counts.get(module.name, 0),
            self.sizes.get(module.name, 0),
        )

    def replacing(self, module: Module, keys: MaterializedTable) -> KeySet:
        """Return a copy with one module's keys replaced by ``keys``, which must be distinct and non-null."""
        module_literal = text_literal(module.name)
        module_keys_df = keys.rows.selectExpr(
            f"{module_literal} AS module",
            f"CAST({quote_identifier(module.key)} AS string) AS pk",
        )
        return KeySet(
            self.rows.filter(f"module != {module_literal}").unionByName(module_keys_df),
            {**self.counts, module.name: keys.count},
            {**self.sizes, module.name: keys.size},
        )

    def restrict(self, df: DataFrame, module: Module) -> DataFrame:
        """Return the rows whose key for ``module`` is in the set."""
        return semi_join(df, [module.key], self.of(module))

    def restrict_closed(self, df: DataFrame, modules: Sequence[Module]) -> DataFrame:
        """Return the joined rows with a key in the set, which must contain all of a row's keys or none."""
        return self.mark_closed(df, modules, "_held").filter("_held").drop("_held")

    def mark_closed(
        self, df: DataFrame, modules: Sequence[Module], flag_column: str
    ) -> DataFrame:
        """Flag rows like ``mark_any``, using a single lookup. The set must contain all of a row's keys or none."""
        codec = NodeCodec(module.name for module in modules)
        first_key = F.coalesce(
            *[codec.node(module.name, module.key) for module in modules]
        )
        nodes = self.whole(module.name for module in modules).transform(
            lambda keys_df: keys_df.select(codec.encode())
        )
        return mark_join(
            df.withColumn("_node", first_key), ["_node"], nodes, flag_column
        ).drop("_node")

    def exclude(self, df: DataFrame, module: Module) -> DataFrame:
        """Return the rows whose key for ``module`` is null or not in the set."""
        return anti_join(df, [module.key], self.of(module))

    def mark(self, df: DataFrame, module: Module, flag_column: str) -> DataFrame:
        """Add ``flag_column``, true for rows whose key for ``module`` is in the set."""
        return mark_join(df, [module.key], self.of(module), flag_column)

    def mark_any(
        self, df: DataFrame, modules: Sequence[Module], flag_column: str
    ) -> DataFrame:
        """Add ``flag_column``, true for joined rows where at least one module's key is in the set."""
        return mark_any_join(
            df, [([module.key], self.of(module)) for module in modules], flag_column
        )

    def with_presence(self, modules: Iterable[Module], flag_column: str) -> DataFrame:
        """Return all keys, with ``flag_column`` true for those that exist in their module."""
        existing_key_dfs = [
            extract_keys(self.restrict(module.rows, module), [module])
            for module in modules
        ]
        flagged_df = accumulate_keys(aligned_union(*existing_key_dfs), self.rows)
        return flagged_df.select("module", "pk", (~F.col("is_new")).alias(flag_column))


def with_key_only_rows(workflow: Workflow, seeds: KeySet) -> Workflow:
    """Return the workflow over key projections, with a key-only placeholder row added for each seed.

    The placeholder lets a deleted key still join to the rows that reference it. For a key that still
    exists, it adds no matches beyond those of the real rows.
    """

    def add_seed_rows(module: Module) -> Module:
        seed_keys = seeds.of(module)
        row_count = None if module.count is None else module.count + seed_keys.count
        return Module(
            module.name,
            aligned_union(workflow.key_projection(module), seed_keys.rows),
            module.key,
            row_count,
        )

    return workflow.with_modules(map(add_seed_rows, workflow.modules))


def extract_keys(
    df: DataFrame, modules: Iterable[Module], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot joined rows into distinct non-null keys, with columns ``extra_columns``, ``module`` and ``pk``."""
    key_structs = [
        F.expr(
            f"struct({text_literal(module.name)} AS module, CAST({quote_identifier(module.key)} AS string) AS pk)"
        )
        for module in modules
    ]
    return (
        df.select(*cols(extra_columns), F.inline(F.array(*key_structs)))
        .filter("pk IS NOT NULL")
        .distinct()
    )


def accumulate_keys(known_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, with ``is_new`` true for rows that are only in ``incoming_df``."""
    union_df = aligned_union(
        known_df.withColumn("is_new", F.lit(False)),
        incoming_df.withColumn("is_new", F.lit(True)),
    )
    return union_df.groupBy(cols(known_df.columns)).agg(
        F.bool_and("is_new").alias("is_new")
    )
