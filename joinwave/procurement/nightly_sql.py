"""DuckDB reference query for late-arriving change log rows."""

LATE_LOG_ROWS = """
WITH usable AS (
    SELECT *, arrived_ts::DATE > update_ts::DATE AS is_late, arrived_ts::DATE::TIMESTAMP AS cutoff_ts
    FROM log_arrivals WHERE pk IS NOT NULL AND update_ts IS NOT NULL
), late AS (
    SELECT *, (epoch_us(cutoff_ts) - epoch_us(update_ts) + 3599999999) // 3600000000 AS overlap_hours
    FROM usable WHERE is_late
)
SELECT module, arrival_id, pk, update_ts, arrived_ts, cutoff_ts, overlap_hours,
       EXISTS (
           SELECT 1 FROM usable
           WHERE NOT is_late AND module = late.module AND pk = late.pk AND update_ts::DATE >= late.update_ts::DATE
       ) AS covered,
       100::DOUBLE * count(*) OVER (PARTITION BY module ORDER BY overlap_hours)
           / count(*) OVER (PARTITION BY module) AS pct_caught
FROM late
"""
