"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from joinwave.concurrency import run_concurrently
from joinwave.functions.columns import (
    col,
    cols,
    equi_join_condition,
    all_not_null,
    numbered_names,
    alias_columns,
)
from joinwave.operators.bloom import BloomFilter
from joinwave.operators.merge import merge_distinct
from joinwave.operators.skew import HotValues, may_be_hot
from joinwave.plans.model import Input, Link, Module, require_unambiguous
from joinwave.settings import SMALL_TABLE_BYTES
from joinwave.sources.scratch import (
    MIN_SAVING_FACTOR,
    MaterializedTable,
    input_bytes,
    materialize,
    as_dataframe,
    write_scratch,
)

ColumnPairs = Sequence[tuple[str, str]]


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnPairs,
    how: str,
    salt_left: bool = True,
    salt_right: bool = True,
) -> DataFrame:
    """Join two DataFrames with disjoint column names, salting hot keys on either side.

    Detecting hot keys costs an extra scan of a large side's join columns. Disable salting for a side
    that is unique on the join key or expensive to compute.
    """
    return _salted_join(
        left, right, on, how, *_find_hot_values(left, right, on, salt_left, salt_right)
    )


def lookup_join(
    table: MaterializedTable | DataFrame,
    lookup: MaterializedTable | DataFrame,
    on: ColumnPairs,
    how: str,
) -> DataFrame:
    """Join a large table to a lookup that has few rows per join key or is only used as a filter.

    The lookup is broadcast to avoid shuffling ``table`` if its measured size allows, unless ``table`` is
    known to be only slightly larger. Otherwise both sides are shuffled and the hot keys of ``table`` are salted.
    """
    lookup = _ensure_materialized(lookup)
    if lookup.repays_broadcast(
        table.size if isinstance(table, MaterializedTable) else math.inf
    ):
        return as_dataframe(table).join(lookup.for_join(), equi_join_condition(on), how)
    should_salt = isinstance(table, DataFrame) or may_be_hot(
        table.rows.sparkSession, table.count
    )
    return equi_join(
        as_dataframe(table),
        lookup.rows,
        on,
        how,
        salt_left=should_salt,
        salt_right=False,
    )


def semi_join(
    df: DataFrame, columns: Sequence[str], lookup: MaterializedTable | DataFrame
) -> DataFrame:
    """Return the rows whose ``columns`` match a row of ``lookup``, pairing columns by position.

    Unless the lookup is cheap to broadcast, a Bloom filter is broadcast instead and only the rows that
    pass it are shuffled. The same applies to the other filtering joins below.
    """
    lookup = _ensure_materialized(lookup)
    return _filter_join(
        prefilter_with_bloom(df, columns, lookup), columns, lookup, "left_semi"
    )


def prefilter_with_bloom(
    df: DataFrame, columns: Sequence[str], lookup: MaterializedTable
) -> DataFrame:
    """Prefilter ``df`` with a broadcast Bloom filter of a large ``lookup``, if one fits. Does not shuffle."""
    _, bloom = _prepare_filter_values(df, columns, lookup)
    return bloom.candidates(df, columns) if bloom else df


def anti_join(
    df: DataFrame, columns: Sequence[str], lookup: MaterializedTable | DataFrame
) -> DataFrame:
    """Return the rows with no match in ``lookup``, including those with a null join key."""
    return mark_join(df, columns, lookup, "_found").filter("NOT _found").drop("_found")


def mark_join(
    df: DataFrame,
    columns: Sequence[str],
    lookup: MaterializedTable | DataFrame,
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true for rows with a match in ``lookup``. The lookup rows must be distinct."""
    return mark_any_join(df, [(columns, lookup)], flag_column)


def mark_any_join(
    df: DataFrame,
    lookups: Sequence[tuple[Sequence[str], MaterializedTable | DataFrame]],
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true for rows that match any lookup. Each lookup's rows must be distinct.

    A single join with an OR condition would run as a nested loop join, so each lookup is joined separately.
    Full rows are shuffled at most once, however many lookups are too large to broadcast.
    """
    prepared_lookups = [
        (columns, *_prepare_filter_values(df, columns, lookup))
        for columns, lookup in lookups
    ]
    large_lookups = [
        (columns, lookup)
        for columns, lookup, bloom in prepared_lookups
        if bloom or not lookup.is_small
    ]
    bloom_filters = [
        (columns, bloom) for columns, _, bloom in prepared_lookups if bloom
    ]
    df = df.withColumn(flag_column, F.lit(False))
    if len(bloom_filters) < len(large_lookups):
        df = _flag_matches_combined(df, large_lookups, flag_column)
    elif large_lookups:
        bloom_flags = numbered_names("_passes", len(bloom_filters))
        for (columns, bloom), name in zip(bloom_filters, bloom_flags):
            df = bloom.mark(df, columns, name)
        is_candidate = F.expr(" OR ".join(bloom_flags))
        df = (
            df.filter(~is_candidate)
            .unionByName(
                _flag_matches_combined(
                    df.filter(is_candidate), large_lookups, flag_column
                )
            )
            .drop(*bloom_flags)
        )
    for columns, lookup, bloom in prepared_lookups:
        if lookup.is_small and not bloom:
            df = _flag_matches(df, columns, lookup, flag_column)
    return df


def aggregate_by_join_key(
    df: DataFrame, columns: Sequence[str], aliases: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per non-null join key for many-to-one joins, renaming ``columns`` to ``aliases``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    Grouping by a struct prevents the join from reusing this aggregation's partitioning, which would
    send all of the other side's rows for a hot key to a single task.
    """
    key_struct = F.struct(*alias_columns(columns, aliases)).alias("_value")
    aggregated_df = (
        df.filter(all_not_null(columns)).groupBy(key_struct).agg(*aggregates)
    )
    return aggregated_df.select(
        "_value.*", *[col(name) for name in aggregated_df.columns[1:]]
    )


def evaluate(
    source: Input,
    columns: Sequence[str] | None = None,
    how: str | None = None,
    ready: Mapping[Link, DataFrame] | None = None,
) -> DataFrame:
    """Build the DataFrame for a module or link. If given, ``how`` overrides every declared join type.

    A precomputed result in ``ready`` is used in place of its link if it has the required columns.
    """
    columns = source.columns if columns is None else list(columns)
    require_unambiguous(source, columns)
    return _evaluate_join_tree(source, columns, how, ready or {}).rows


def filter_source_columns(source: Input, names: Sequence[str]) -> list[str]:
    """Return the names that are columns of ``source``."""
    source_columns = set(source.columns)
    return [name for name in names if name in source_columns]


class _JoinResult(NamedTuple):
    rows: DataFrame
    may_be_hot: bool
    is_join: bool = False
    has_hot_values: bool = False
    padded: frozenset[str] = frozenset()

    def as_input(
        self, join_columns: Sequence[str], spark_splits_skew: bool
    ) -> tuple[DataFrame, bool]:
        """Return the input DataFrame for the next join and whether to salt it.

        Profiling an upstream join requires materializing it. This is skipped if that join had no skew,
        null-pads none of the join columns, and AQE can split any new skew.
        """
        if not (self.is_join and self.may_be_hot):
            return self.rows, self.may_be_hot
        if (
            spark_splits_skew
            and not self.has_hot_values
            and self.padded.isdisjoint(join_columns)
        ):
            return self.rows, False
        return write_scratch(self.rows), True


def _evaluate_join_tree(
    source: Input, columns: list[str], how: str | None, ready: Mapping[Link, DataFrame]
) -> _JoinResult:
    source_df = source.rows if isinstance(source, Module) else ready.get(source)
    if source_df is not None and set(columns) <= set(source_df.columns):
        row_count = source.count if isinstance(source, Module) else None
        return _JoinResult(
            source_df.select(cols(columns)),
            may_be_hot(source_df.sparkSession, row_count),
        )
    join_type = how or source.how
    left_result = _evaluate_join_tree(
        source.left,
        filter_source_columns(source.left, columns) + source.left_columns,
        how,
        ready,
    )
    right_result = _evaluate_join_tree(
        source.right,
        filter_source_columns(source.right, columns) + source.right_columns,
        how,
        ready,
    )
    left, salt_left = left_result.as_input(
        source.left_columns, spark_splits_skew=join_type in ("inner", "left")
    )
    right, salt_right = right_result.as_input(
        source.right_columns, spark_splits_skew=join_type in ("inner", "right")
    )
    hot_values = _find_hot_values(left, right, source.on, salt_left, salt_right)
    joined_df = _salted_join(left, right, source.on, join_type, *hot_values)
    null_padded_columns = {
        "inner": [],
        "left": right.columns,
        "right": left.columns,
        "full": joined_df.columns,
    }[join_type]
    return _JoinResult(
        joined_df.select(cols(columns)),
        left_result.may_be_hot or right_result.may_be_hot,
        is_join=True,
        has_hot_values=any(hot_values),
        padded=left_result.padded | right_result.padded | set(null_padded_columns),
    )


def _find_hot_values(
    left: DataFrame,
    right: DataFrame,
    on: ColumnPairs,
    salt_left: bool,
    salt_right: bool,
) -> tuple[HotValues | None, HotValues | None]:
    left_columns, right_columns = zip(*on)
    can_salt = _has_lossless_key_comparison(left, right, on)
    sides = (left, left_columns) if salt_left else None, (
        (right, right_columns) if salt_right else None
    )
    if not (can_salt and any(sides)):
        return None, None
    return tuple(
        run_concurrently(
            left.sparkSession, lambda side: side and HotValues.find(*side), sides
        )
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnPairs,
    how: str,
    left_hot_values: HotValues | None,
    right_hot_values: HotValues | None,
) -> DataFrame:
    left_columns, right_columns = zip(*on)
    salt_pairs = []
    use_sort_merge = _have_similar_size(left, right)
    if left_hot_values:
        left = left_hot_values.scatter(left, left_columns, "_left_salt")
        right = left_hot_values.replicate(right, right_columns, "_right_copy")
        salt_pairs.append(("_left_salt", "_right_copy"))
    if right_hot_values:
        right = right_hot_values.scatter(right, right_columns, "_right_salt")
        left = right_hot_values.replicate(left, left_columns, "_left_copy")
        salt_pairs.append(("_right_salt", "_left_copy"))

    joined_df = left.join(
        right.hint("merge") if use_sort_merge else right,
        equi_join_condition([*on, *salt_pairs]),
        how,
    )
    for salt_column, replica_column in salt_pairs:
        if how in ("left", "right", "full"):
            # A replicated row matches under at least one salt, so drop its unmatched, null-padded replicas.
            joined_df = joined_df.filter(
                f"{salt_column} IS NOT NULL OR {replica_column} = 0"
            )
        joined_df = joined_df.drop(salt_column, replica_column)
    return joined_df


def _have_similar_size(left: DataFrame, right: DataFrame) -> bool:
    """Return whether auto-broadcasting the smaller side would load the driver for little benefit."""
    smaller_bytes, larger_bytes = sorted(map(input_bytes, (left, right)))
    return (
        smaller_bytes > SMALL_TABLE_BYTES.of(left.sparkSession)
        and smaller_bytes * MIN_SAVING_FACTOR > larger_bytes
    )


def _ensure_materialized(table: MaterializedTable | DataFrame) -> MaterializedTable:
    return table if isinstance(table, MaterializedTable) else materialize(table)


def _prepare_filter_values(
    df: DataFrame, columns: Sequence[str], lookup: MaterializedTable | DataFrame
) -> tuple[MaterializedTable, BloomFilter | None]:
    """Return the materialized lookup and the Bloom filter to broadcast in its place, if any."""
    lookup = _ensure_materialized(lookup)
    return lookup, (
        BloomFilter.for_broadcast(lookup)
        if _should_use_bloom_filter(df, columns, lookup)
        else None
    )


def _should_use_bloom_filter(
    df: DataFrame, columns: Sequence[str], lookup: MaterializedTable
) -> bool:
    return not lookup.is_light and _has_lossless_key_comparison(
        df, lookup.rows, list(zip(columns, lookup.rows.columns))
    )


def _flag_matches_combined(
    df: DataFrame,
    lookups: Sequence[tuple[Sequence[str], MaterializedTable]],
    flag_column: str,
) -> DataFrame:
    """Flag rows matching any lookup by semi-joining only the join columns, then joining the matches back."""
    if len(lookups) == 1:
        return _flag_matches(df, *lookups[0], flag_column)
    join_columns = cols(name for columns, _ in lookups for name in columns)
    matched_keys_df = merge_distinct(
        *[semi_join(df.select(join_columns), *lookup) for lookup in lookups]
    )
    # Struct equality is null-safe for the struct's fields.
    composite_key = F.struct(*join_columns).alias("_combination")
    flagged_df = _flag_matches(
        df.select("*", composite_key),
        ["_combination"],
        matched_keys_df.select(composite_key),
        flag_column,
    )
    return flagged_df.drop("_combination")


def _flag_matches(
    df: DataFrame,
    columns: Sequence[str],
    lookup: MaterializedTable | DataFrame,
    flag_column: str,
) -> DataFrame:
    aliases = numbered_names("_wanted", len(columns))
    return (
        _filter_join(df, columns, lookup, "left")
        .withColumn(flag_column, col(flag_column) | all_not_null(aliases))
        .drop(*aliases)
    )


def _filter_join(
    df: DataFrame,
    columns: Sequence[str],
    lookup: MaterializedTable | DataFrame,
    how: str,
) -> DataFrame:
    aliases = numbered_names("_wanted", len(columns))
    aliased_lookup = _ensure_materialized(
        lookup.transform(lambda lookup_df: lookup_df.toDF(*aliases))
    )
    on = list(zip(columns, aliases))
    if aliased_lookup.is_small and _should_use_bloom_filter(
        df, columns, aliased_lookup
    ):
        # The lookup fits in any task's memory, so use a shuffle hash join to avoid a sort. AQE handles any skew.
        return df.join(
            aliased_lookup.rows.hint("shuffle_hash"), equi_join_condition(on), how
        )
    return lookup_join(df, aliased_lookup, on, how)


def _has_lossless_key_comparison(
    left: DataFrame, right: DataFrame, on: ColumnPairs
) -> bool:
    """Return whether the join keys compare without a cast that could make distinct values equal."""
    type_pairs = [
        (left.schema[left_column].dataType, right.schema[right_column].dataType)
        for left_column, right_column in on
    ]
    return all(
        left_type == right_type
        or (
            isinstance(left_type, IntegralType) and isinstance(right_type, IntegralType)
        )
        for left_type, right_type in type_pairs
    )
