"""SHA-256 row fingerprints for comparing snapshots without shuffling full rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from joinwave.functions.columns import col, quote_identifier

# Delimiter between values in a plain fingerprint.
SEPARATOR = "||"

# The default JSON timestamp formats drop microseconds.
_LOSSLESS_JSON_OPTIONS = """map(
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timeZone', 'UTC')"""


def plain_fingerprint(names: Iterable[str]) -> Column:
    """Hash the non-null column values, concatenated with ``||``.

    Reproducible in any SQL engine, but ambiguous: ``('a', null)`` and ``(null, 'a')`` collide,
    as do rows where a ``|`` shifts across a column boundary.
    """
    return F.sha2(
        F.concat_ws(SEPARATOR, *[col(name).cast("string") for name in names]), 256
    )


def safe_fingerprint(fields: Iterable[StructField]) -> Column:
    """Return a hash that matches for two rows exactly when all their values are null-safe equal."""
    return F.sha2(serialize_fields(fields), 256)


def serialize_fields(fields: Iterable[StructField]) -> Column:
    """Serialize the fields into one string of length-prefixed values, with ``-`` as the null marker."""
    parts = []
    for field in fields:
        value_sql = _lossless_string_sql(field)
        parts.append(
            f"coalesce(concat(CAST(octet_length({value_sql}) AS string), ':', {value_sql}), '-')"
        )
    return F.expr(f"concat({', '.join(parts)})")


def _lossless_string_sql(field: StructField) -> str:
    """Return SQL that losslessly converts the field to a string, independent of the session time zone."""
    identifier = quote_identifier(field.name)
    match field.dataType:
        case BinaryType():
            return f"hex({identifier})"
        case TimestampType():
            return f"CAST(unix_micros({identifier}) AS string)"
        case MapType():
            return f"to_json(array_sort(map_entries({identifier})), {_LOSSLESS_JSON_OPTIONS})"
        case ArrayType() | StructType():
            return f"to_json({identifier}, {_LOSSLESS_JSON_OPTIONS})"
        case _:
            return f"CAST({identifier} AS string)"
