"""DuckDB reference queries for the final output of streaming jobs that have no batch equivalent."""

from joinwave.procurement.sql_parts import (
    BILLING_MODULES,
    CUTOFF,
    SPENDING_ROWS,
    build_closure_cte,
    build_statement,
)

CHANGE_VOLUME = build_statement(
    """
    SELECT module, CAST(update_ts AS DATE) AS change_day, count(*) AS log_rows, count(DISTINCT pk) AS changed_keys
    FROM feed WHERE pk IS NOT NULL AND update_ts IS NOT NULL GROUP BY module, change_day"""
)

ENRICHED_SPEND_CHANGES = f"""
    SELECT objectcode, update_ts, o_contract_id, o_amount, contract_id, c_project_id, c_status
    FROM spend_log
    LEFT JOIN spend_objects USING (objectcode)
    LEFT JOIN contracts ON o_contract_id = contract_id AND o_currency = c_currency
    WHERE objectcode IS NOT NULL AND update_ts >= {CUTOFF}"""

AFFECTED_SPENDING_KEYS = build_statement(
    build_closure_cte((SPENDING_ROWS, BILLING_MODULES)), "SELECT * FROM affected"
)
