"""Operators for comparing two snapshots of a table.

A join result may have duplicate or null keys, so the snapshots are unioned and grouped instead of
joined. This avoids join fan-out, and partial aggregation collapses duplicates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from joinwave.functions.columns import col, cols, require_columns
from joinwave.functions.fingerprints import (
    plain_fingerprint,
    safe_fingerprint,
    serialize_fields,
)
from joinwave.operators.joins import equi_join, mark_join, semi_join
from joinwave.operators.merge import aligned_union
from joinwave.sources.scratch import materialize, write_scratch

# The 96-bit checksum is split into parts small enough that summing 10^12 rows per key cannot overflow.
_CHECKSUM_PARTS = 4
_CHECKSUM_PART_BITS = 24


def changeset(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from ``old`` to ``new``: ``operation`` (delete or insert), ``copies`` and the row."""
    net_counts = (
        _union_snapshots(old, new)
        .groupBy(cols(new.columns))
        .agg(F.expr("sum(_sign) AS _gained"))
    )
    return net_counts.filter("_gained != 0").select(
        F.expr("if(_gained < 0, 'delete', 'insert') AS operation"),
        F.expr("abs(_gained) AS copies"),
        *cols(new.columns),
    )


def apply_changeset(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the deletes and inserts of a ``changeset`` to a replica of a view.

    Only rows whose hash matches a deleted row are shuffled. Deleting a nonexistent row is a no-op.
    """
    require_columns(
        changes, ["operation", "copies", *replica.columns], "the change set"
    )
    row_hash = F.xxhash64(
        *[col(name).cast("string") for name in replica.columns]
    ).alias("_digest")

    def expand_changes(operation: str) -> DataFrame:
        exploded = changes.filter(F.col("operation") == operation).selectExpr(
            "*", "explode(sequence(1, copies)) AS _n"
        )
        return exploded.select(
            [
                col(field.name).cast(field.dataType).alias(field.name)
                for field in replica.schema
            ]
        )

    marked = mark_join(
        replica.select("*", row_hash),
        ["_digest"],
        expand_changes("delete").select(row_hash).distinct(),
        "_listed",
    )
    delete_candidates, unaffected = (
        marked.filter(predicate).select(cols(replica.columns))
        for predicate in ("_listed", "NOT _listed")
    )
    return aligned_union(
        unaffected,
        delete_candidates.exceptAll(expand_changes("delete")),
        expand_changes("insert"),
    )


def find_mismatches(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys for which ``actual`` has extra rows (``surplus_rows``) or lacks rows (``missing_rows``)."""
    combined = _union_snapshots(actual, expected)
    fingerprint = F.unhex(safe_fingerprint(_value_fields(combined, keys)))
    net_counts = (
        combined.groupBy(*cols(keys), fingerprint)
        .agg(F.expr("sum(_sign) AS _gained"))
        .filter("_gained != 0")
    )
    return net_counts.groupBy(cols(keys)).agg(
        F.expr("sum(greatest(-_gained, 0)) AS surplus_rows"),
        F.expr("sum(greatest(_gained, 0)) AS missing_rows"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``old_rows``, ``new_rows`` and ``status`` (added, removed, changed or unchanged) per key.

    New rows add their hash to their key's checksum and old rows subtract it, so identical rows cancel
    out regardless of order and only one shuffle is needed.
    """
    combined = _union_snapshots(old, new)
    serialized = combined.select(
        *cols(keys),
        "_sign",
        serialize_fields(_value_fields(combined, keys)).alias("_text"),
    )
    checksum_conditions = [
        f"sum(_sign * shiftright(xxhash64({part}, _text), {64 - _CHECKSUM_PART_BITS})) = 0"
        for part in range(_CHECKSUM_PARTS)
    ]
    key_stats = serialized.groupBy(cols(keys)).agg(
        F.expr("count_if(_sign < 0) AS old_rows"),
        F.expr("count_if(_sign > 0) AS new_rows"),
        F.expr(" AND ".join(checksum_conditions)).alias("_balanced"),
    )
    status = F.expr(
        """
        CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
             WHEN old_rows = new_rows AND _balanced THEN 'unchanged' ELSE 'changed' END"""
    )
    return key_stats.withColumn("status", status).drop("_balanced")


def compare_value_sets(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    column_groups: Sequence[Sequence[str]],
) -> DataFrame:
    """Compare each key's set of distinct values for several column groups at once.

    Returns the keys, ``in_old``, ``in_new`` and ``differs``, an array with one flag per column group.
    """
    combined = _union_snapshots(old, new)
    fingerprints = [
        F.unhex(safe_fingerprint(combined.schema[name] for name in group))
        for group in column_groups
    ]
    values = combined.select(
        *cols(keys),
        "_sign",
        F.posexplode(F.array(*fingerprints)).alias("_aspect", "_value"),
    )
    presence_flags = values.groupBy(*cols(keys), "_aspect", "_value").agg(
        F.expr("bool_or(_sign < 0) AS _old"), F.expr("bool_or(_sign > 0) AS _new")
    )
    diff_flags = [
        F.expr(f"bool_or(_aspect = {index} AND _old != _new)")
        for index in range(len(column_groups))
    ]
    return presence_flags.groupBy(cols(keys)).agg(
        F.bool_or("_old").alias("in_old"),
        F.bool_or("_new").alias("in_new"),
        F.array(*diff_flags).alias("differs"),
    )


def column_drift(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each non-key column, count the keys present in both snapshots whose values changed.

    Full rows are compared first, and only the changed keys are then compared column by column.
    """
    value_columns = [name for name in new.columns if name not in keys]
    key_hash = F.xxhash64(*[col(key).cast("string") for key in keys]).alias("_digest")
    common_keys = snapshot_diff(old, new, keys).filter("old_rows > 0 AND new_rows > 0")
    common_keys = write_scratch(common_keys.select(key_hash, "status"))
    # A hash collision only causes an extra key to be compared; it does not affect the result.
    changed_hashes = materialize(
        common_keys.filter("status = 'changed'").select("_digest")
    )
    old, new = (
        semi_join(df.select("*", key_hash), ["_digest"], changed_hashes).drop("_digest")
        for df in (old, new)
    )
    column_diffs = compare_value_sets(
        old, new, keys, [[name] for name in value_columns]
    ).filter("in_old AND in_new")
    totals = aligned_union(
        common_keys.select("status"), column_diffs.select("differs")
    ).agg(
        F.count("status").alias("compared_keys"),
        F.array(
            *[
                F.count_if(F.col("differs")[index])
                for index in range(len(value_columns))
            ]
        ).alias("changed"),
    )
    per_column = F.explode(F.map_from_arrays(F.lit(value_columns), "changed")).alias(
        "column_name", "changed_keys"
    )
    return totals.select("compared_keys", per_column).select(
        "column_name", "compared_keys", "changed_keys"
    )


def hash_comparison(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join the snapshots on one key and return the plain fingerprint from each side.

    Returns ``<key>_old``, ``hashkey_old``, the key and ``hashkey``. Null keys never match, and
    duplicate keys produce a Cartesian product; ``snapshot_diff`` avoids both problems.
    """
    require_columns(old, new.columns, "the old snapshot")
    fingerprint = plain_fingerprint(name for name in old.columns if name in new.columns)
    old_hashes = write_scratch(
        old.select(col(key).alias(f"{key}_old"), fingerprint.alias("hashkey_old"))
    )
    new_hashes = write_scratch(new.select(col(key), fingerprint.alias("hashkey")))
    return equi_join(old_hashes, new_hashes, [(f"{key}_old", key)], "full")


def _union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union the snapshots using the columns of ``new``, with ``_sign`` -1 for old rows and 1 for new rows."""
    require_columns(old, new.columns, "the old snapshot")
    old = old.select(*cols(new.columns), F.lit(-1).alias("_sign"))
    return old.unionByName(new.withColumn("_sign", F.lit(1)))


def _value_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [field for field in df.schema if field.name not in (*keys, "_sign")]
