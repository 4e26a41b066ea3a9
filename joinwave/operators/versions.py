"""Track a view's row history across a series of published changesets.

A change has a ``version``, an ``operation``, a number of ``copies`` and the view's columns. Rows are
compared on all columns with null-safe equality. Any number of versions is applied in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinwave.functions.columns import col, cols
from joinwave.operators.joins import mark_join
from joinwave.operators.merge import aligned_union


def rejection_reason() -> Column:
    """Return the reason a change is invalid, or null if it is valid."""
    return F.expr("""
        CASE WHEN NOT coalesce(version > 0, false) THEN 'version is not positive'
             WHEN NOT coalesce(operation IN ('delete', 'insert'), false) THEN 'unknown operation'
             WHEN NOT coalesce(copies > 0, false) THEN 'copies is not positive' END""")


def count_row_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of ``copies``."""
    return df.groupBy(cols(df.columns)).agg(F.count("*").alias("copies"))


def compute_net_changes(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum the ``_deleted`` and ``_inserted`` copies per row and version. Duplicate changes count once."""
    aggregations = {
        name: F.expr(
            f"aggregate(collect_set(if(operation = '{operation}', copies, NULL)), 0L, (a, b) -> a + b)"
        )
        for name, operation in (("_deleted", "delete"), ("_inserted", "insert"))
    }
    grouped_changes = changes_df.filter(rejection_reason().isNull()).groupBy(
        *cols(columns), "version"
    )
    return grouped_changes.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )


def split_by_changes(
    df: DataFrame, changes_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into unchanged and changed by row hash. A hash collision may classify an unchanged row as changed."""
    row_hash = F.xxhash64(*[col(name).cast("string") for name in columns]).alias(
        "_digest"
    )
    marked_df = mark_join(
        df.select("*", row_hash),
        ["_digest"],
        changes_df.select(row_hash).distinct(),
        "_named",
    )
    return marked_df.filter("NOT _named").select(cols(df.columns)), marked_df.filter(
        "_named"
    ).select(cols(df.columns))


def compute_running_counts(
    initial_counts_df: DataFrame, net_changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``copies`` after every version that changes it, and that version's ``missed`` deletes.

    ``initial_counts_df`` gives the starting ``copies``, as of a ``version`` before those in ``net_changes_df``. Each
    version deletes up to the available copies, then inserts. A count clamped at zero equals the running sum
    plus its largest deficit so far, so two window functions replace a loop over the versions.
    """
    history_df = aligned_union(
        initial_counts_df.withColumnRenamed("copies", "_inserted").withColumn(
            "_deleted", F.lit(0)
        ),
        net_changes_df,
    )
    version_window = Window.partitionBy(cols(columns)).orderBy("version")
    history_df = history_df.withColumn(
        "_sum", F.sum(F.expr("_inserted - _deleted")).over(version_window)
    )
    history_df = history_df.withColumn(
        "_short", F.max(F.expr("greatest(_inserted - _sum, 0)")).over(version_window)
    )
    missed_deletes = F.col("_short") - F.lag("_short", default=0).over(version_window)
    return history_df.select(
        *cols(columns),
        "version",
        F.expr("_sum + _short AS copies"),
        missed_deletes.alias("missed"),
    )


def compute_validity_intervals(
    running_counts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the version intervals ``[valid_from, valid_to)`` in which a row's count is constant and positive."""
    version_window = Window.partitionBy(cols(columns)).orderBy("version")
    changed_df = running_counts_df.withColumn(
        "_before", F.lag("copies", default=0).over(version_window)
    ).filter("copies != _before")
    bounds = F.col("version").alias("valid_from"), F.lead("version").over(
        version_window
    ).alias("valid_to")
    return changed_df.select(*cols(columns), "copies", *bounds).filter("copies > 0")
