"""Unions of DataFrames by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def aligned_union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Columns are in order of first appearance."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name and deduplicate the rows, treating nulls as equal."""
    return aligned_union(*dfs).distinct()
