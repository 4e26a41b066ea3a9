"""DuckDB reference queries for the change log jobs."""

from joinwave.procurement.sql_parts import CUTOFF, build_statement

CHANGE_FEED = build_statement("SELECT * FROM feed")

CHANGED_SINCE = build_statement(
    f"SELECT module, pk FROM feed WHERE update_ts >= {CUTOFF}"
)

SEED_KEYS = build_statement("SELECT * FROM seeds")

LOAD_COUNTS = build_statement(
    "judged AS (SELECT *, pk IS NOT NULL AND update_ts IS NOT NULL AS usable FROM feed)",
    """
    SELECT module, CAST(update_ts AS DATE) AS change_day,
        count(DISTINCT (pk, update_ts)) FILTER (usable) AS loaded_rows,
        count(*) FILTER (usable) - loaded_rows AS repeated_rows,
        count(*) FILTER (NOT usable) AS rejected_rows
    FROM judged GROUP BY module, change_day""",
)

LATEST_CHANGES = build_statement(f"""
    SELECT module, pk, max(update_ts) AS last_ts,
        CASE WHEN max(update_ts) < {CUTOFF} THEN 'kept'
             WHEN min(update_ts) >= {CUTOFF} THEN 'inserted' ELSE 'updated' END AS outcome
    FROM feed WHERE pk IS NOT NULL AND update_ts IS NOT NULL GROUP BY module, pk""")
