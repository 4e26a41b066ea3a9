"""Single-pass approximate queries using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.functions.columns import col, cols
from joinwave.operators.bloom import BloomFilter
from joinwave.operators.joins import lookup_join
from joinwave.operators.merge import aligned_union
from joinwave.sources.scratch import MaterializedTable

# 2^14 registers give a relative standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# Top-k sketches are pre-aggregated into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def estimate_changed_keys(changes_df: DataFrame) -> DataFrame:
    """Return a change feed's exact ``log_rows`` and approximate distinct key count per module and ``period``.

    A period is either a day or ``all``, which is estimated from the union of the daily sketches.
    """
    day = F.col("update_ts").cast("date").cast("string").alias("day")
    # Hash the keys first because the HLL sketch ignores empty strings.
    daily_df = changes_df.groupBy("module", day).agg(
        F.count("*").alias("log_rows"),
        F.hll_sketch_agg(F.xxhash64("pk"), _HLL_LOG_REGISTERS).alias("sketch"),
    )
    periods_df = daily_df.withColumn("period", F.explode(F.array("day", F.lit("all"))))
    return periods_df.groupBy("module", "period").agg(
        F.sum("log_rows").alias("log_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
    )


def bloom_prefilter(df: DataFrame, column: str, keys: MaterializedTable) -> DataFrame:
    """Keep all rows whose ``column`` is in the single-column ``keys``, plus a few false positives. Drop nulls.

    Rows are tested against a Bloom filter of about four bytes per key, so the result depends only on the
    keys. A filter that is too large to broadcast is joined by page, with skewed pages salted.
    """
    bloom = BloomFilter.of(keys)
    probe_df, might_contain = bloom.locate(df.filter(col(column).isNotNull()), [column])
    return (
        lookup_join(probe_df, bloom.pages, [("_own_page", "_page")], "inner")
        .filter(might_contain)
        .select(cols(df.columns))
    )


def find_frequent_values(
    tables: Iterable[tuple[DataFrame, Sequence[str]]], min_share: float
) -> DataFrame:
    """Return ``column_name``, ``join_value`` and ``approx_rows`` for the values that skew a join.

    The result includes every value found in at least ``min_share`` of a column's non-null rows, and none
    below half that share. The count error is less than ``min_share / 4`` of those rows.
    """
    values_df = aligned_union(
        *[_unpivot_join_columns(df, columns) for df, columns in tables]
    )
    # The sketch's error is at most 3.5 rows per tracked value, divided by its load factor.
    max_items_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_df = values_df.groupBy(
        "column_name", F.spark_partition_id() % _MERGE_GROUPS
    ).agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(join_value, {max_items_tracked}) AS sketch"),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_values_df = merged_df.selectExpr(
        "column_name",
        "total",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (join_value, approx_rows)",
    )
    return top_values_df.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total")
    ).drop("total")


def _unpivot_join_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    strings_df = df.select([col(name).cast("string").alias(name) for name in columns])
    return strings_df.unpivot([], None, "column_name", "join_value").filter(
        "join_value IS NOT NULL"
    )
