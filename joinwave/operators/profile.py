"""Exact statistics on keys, joins and incremental refresh savings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.concurrency import run_concurrently
from joinwave.functions.columns import (
    col,
    all_not_null,
    numbered_names,
    alias_columns,
    require_columns,
)
from joinwave.operators.deltas import module_delta
from joinwave.operators.joins import evaluate
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Link, Module


def profile_keys(table_name: str, df: DataFrame, key_column: str) -> DataFrame:
    """Return one row with ``row_count``, ``null_keys`` and ``distinct_keys``. Null counts as one distinct key."""
    key_counts_df = df.groupBy(col(key_column).alias("_key")).agg(
        F.count("*").alias("_rows")
    )
    return key_counts_df.agg(
        F.lit(table_name).alias("table_name"),
        F.expr("coalesce(sum(_rows), 0) AS row_count"),
        F.expr("coalesce(sum(_rows) FILTER (WHERE _key IS NULL), 0) AS null_keys"),
        F.count("*").alias("distinct_keys"),
    )


def count_joinable_rows(
    table_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row with ``row_count`` and ``joinable_rows``, the number of rows with no null in ``columns``."""
    require_columns(df, columns, table_name)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_if(all_not_null(columns)).alias("joinable_rows"),
    )


def join_fanout(link: Link) -> DataFrame:
    """Return one row with a link's cardinality and skew, using counts per join key instead of running the join.

    ``max_left_fanout`` and ``max_right_fanout`` are the maximum number of matches per left and right row.
    """
    aliases = numbered_names("_value", len(link.on))
    side_dfs = [
        evaluate(side, columns).select(
            *alias_columns(columns, aliases), F.lit(side is link.left).alias("_is_left")
        )
        for side, columns in (
            (link.left, link.left_columns),
            (link.right, link.right_columns),
        )
    ]
    key_counts_df = (
        aligned_union(*side_dfs)
        .groupBy(aliases)
        .agg(
            F.count_if("_is_left").alias("lefts"),
            F.count_if(~F.col("_is_left")).alias("rights"),
        )
    )
    key_counts_df = key_counts_df.withColumn(
        "matched", all_not_null(aliases) & F.expr("lefts > 0 AND rights > 0")
    )
    return key_counts_df.agg(
        F.lit(link.name).alias("link_name"),
        F.expr(
            "coalesce(sum(lefts * rights) FILTER (WHERE matched), 0) AS matched_pairs"
        ),
        F.expr("coalesce(sum(lefts) FILTER (WHERE NOT matched), 0) AS unmatched_left"),
        F.expr(
            "coalesce(sum(rights) FILTER (WHERE NOT matched), 0) AS unmatched_right"
        ),
        F.expr("coalesce(max(rights) FILTER (WHERE matched), 0) AS max_left_fanout"),
        F.expr("coalesce(max(lefts) FILTER (WHERE matched), 0) AS max_right_fanout"),
    )


def compute_prefilter_stats(modules: Iterable[Module], seeds: KeySet) -> DataFrame:
    """Count each module's seed keys (``delta_count``) and the delta rows they produce (``prefilter_count``)."""

    def compute_module_stats(module: Module) -> DataFrame:
        return module_delta(module, seeds, columns=[]).agg(
            F.lit(module.name).alias("module"),
            F.lit(seeds.of(module).count).cast("long").alias("delta_count"),
            F.count("*").alias("prefilter_count"),
        )

    return aligned_union(
        *run_concurrently(seeds.rows.sparkSession, compute_module_stats, modules)
    )


def build_savings_report(modules: Iterable[Module], affected_keys: KeySet) -> DataFrame:
    """Report each module's ``total_rows``, ``affected_rows`` and the percentage of rows that a refresh skips."""
    report_dfs = [
        affected_keys.mark(
            module.rows.select(col(module.key)), module, "_affected"
        ).agg(
            F.lit(module.name).alias("module"),
            F.count("*").alias("total_rows"),
            F.count_if("_affected").alias("affected_rows"),
        )
        for module in modules
    ]
    pct_skipped = F.try_divide(
        100.0 * (F.col("total_rows") - F.col("affected_rows")), F.col("total_rows")
    )
    return aligned_union(*report_dfs).withColumn("pct_skipped", pct_skipped)
