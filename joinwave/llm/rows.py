"""Helpers for building row keys and joining results back to rows, regardless of their ids and other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.operators.joins import lookup_join
from joinwave.sources.scratch import MaterializedTable

NODE_TYPE = "struct<id: bigint, digest: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def valid_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_node_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a deterministic key that identifies a row by its id and a hash of its content.

    Keys sort by id, with nulls last.
    """
    node_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(
        node_id.alias("id"), F.xxhash64(*content_cols).alias("digest")
    ).cast(NODE_TYPE)


def document_node_key() -> Column:
    return make_node_key("doc_id", text_bytes())


def node_to_id(node: Column) -> Column:
    return F.nullif(node["id"], F.lit(_NULL_ID_SENTINEL))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().int}"


def with_derived_columns(
    df: DataFrame, value: Column, columns_fn: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate ``value`` once per row and add or replace the columns that ``columns_fn`` derives from it."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(columns_fn(F.col(temp_col))))
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    join_key: Column,
    results: MaterializedTable,
    columns_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results``, matching its first column to ``join_key``, and derive columns from the matched row.

    ``columns_fn`` receives that row as a struct, or null if there is no match. The results are
    broadcast if their measured size allows; otherwise hot keys are salted.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    result_col = temp_column_name()
    lookup = results.transform(
        lambda table: table.select(
            table[0].alias(right_key), F.struct("*").alias(result_col)
        )
    )
    joined = lookup_join(
        df.withColumn(left_key, join_key), lookup, [(left_key, right_key)], "left"
    )
    return joined.withColumns(dict(columns_fn(F.col(result_col)))).drop(
        left_key, right_key, result_col
    )
