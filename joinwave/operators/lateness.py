"""Detection of late-arriving change log rows that missed their nightly cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinwave.operators.joins import lookup_join, semi_join
from joinwave.sources.scratch import materialize


def find_late_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Return the rows (``module``, ``pk``, ``update_ts``) whose ``arrived_ts`` is on a later day than ``update_ts``.

    Adds ``cutoff_ts``, the last midnight before arrival; ``overlap_hours``, the lookback from that cutoff needed
    to include the row; ``covered``, whether an on-time row from the same update day or later refreshes the key
    anyway; and ``pct_caught``, the percentage of the module's late rows that this lookback would include.
    """
    days_late = "datediff(date(arrived_ts), date(update_ts))"
    valid_df = arrivals_df.dropna(subset=["pk", "update_ts"])
    late_arrivals = materialize(
        valid_df.filter(f"{days_late} > 0").withColumns(
            {
                "cutoff_ts": F.to_date("arrived_ts").cast(
                    arrivals_df.schema["arrived_ts"].dataType
                ),
                "overlap_hours": F.expr(f"24L * {days_late} - hour(update_ts)"),
            }
        )
    )

    key_columns = ["module", "pk"]
    on_time_df = semi_join(
        valid_df.filter(f"{days_late} <= 0"),
        key_columns,
        late_arrivals.rows.select(key_columns).distinct(),
    )
    latest_on_time_df = (
        on_time_df.groupBy(key_columns)
        .agg(F.max(F.to_date("update_ts")))
        .toDF("_module", "_pk", "_newest")
    )
    enriched_df = lookup_join(
        late_arrivals, latest_on_time_df, [("module", "_module"), ("pk", "_pk")], "left"
    )

    overlap_counts_df = late_arrivals.rows.groupBy("module", "overlap_hours").count()
    module_window = Window.partitionBy("module")
    cumulative_pct = (
        100.0
        * F.sum("count").over(module_window.orderBy("overlap_hours"))
        / F.sum("count").over(module_window)
    )
    pct_caught_df = overlap_counts_df.select(
        "module", "overlap_hours", cumulative_pct
    ).toDF("_of_module", "_hours", "pct_caught")
    joined_df = lookup_join(
        enriched_df,
        pct_caught_df,
        [("module", "_of_module"), ("overlap_hours", "_hours")],
        "inner",
    )
    is_covered = F.expr("coalesce(_newest >= date(update_ts), false) AS covered")
    return joined_df.select(*late_arrivals.rows.columns, is_covered, "pct_caught")
