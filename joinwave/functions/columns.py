"""Helpers for building expressions from column names.

These use SQL strings where possible: each ``Column`` operation costs about a dozen JVM calls, which
adds up in jobs that build a plan per step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from joinwave.errors import SchemaError

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.expr(quote_identifier(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Return the named columns, deduplicated in order of first occurrence."""
    return [col(name) for name in dict.fromkeys(names)]


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
    )


def any_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when at least one named column is non-null."""
    return F.expr(
        " OR ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
    )


def equi_join_condition(
    key_pairs: Iterable[tuple[str, str]], null_matches_null: bool = False
) -> Column:
    """Build an equi-join condition, optionally null-safe, from (left, right) column name pairs."""
    operator = "<=>" if null_matches_null else "="
    return F.expr(
        " AND ".join(
            f"{quote_identifier(left)} {operator} {quote_identifier(right)}"
            for left, right in key_pairs
        )
    )


def numbered_names(prefix: str, count: int) -> list[str]:
    """Generate ``count`` temporary column names of the form ``<prefix>_<index>``."""
    return [f"{prefix}_{index}" for index in range(count)]


def alias_columns(names: Iterable[str], new_names: Iterable[str]) -> list[Column]:
    """Alias the named columns to ``new_names``, matched by position."""
    return [
        F.expr(f"{quote_identifier(old)} AS {quote_identifier(new)}")
        for old, new in zip(names, new_names, strict=True)
    ]


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quote_identifier(field.name)} AS string)), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` naming the table and the missing columns if ``df`` lacks any of ``names``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(names) if name not in existing_columns
    ]
    if missing_columns:
        raise SchemaError(f"{table_name} lacks column(s): {', '.join(missing_columns)}")
