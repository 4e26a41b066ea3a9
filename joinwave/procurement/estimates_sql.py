"""DuckDB reference queries for the exact values that the estimation jobs approximate."""

from joinwave.procurement.estimates import JOIN_COLUMNS
from joinwave.procurement.platform import BILLING_COLUMNS, MODULES
from joinwave.procurement.sql_parts import (
    LEDGER_ROWS,
    build_closure_cte,
    for_each_module,
    build_statement,
)

_SAME_ROW = " AND ".join(
    f"stored.{name} IS NOT DISTINCT FROM fresh.{name}" for name in BILLING_COLUMNS
)

EXACT_KEYS_PER_PERIOD = build_statement("""
    SELECT module, period, count(*) AS log_rows, count(DISTINCT pk) AS distinct_keys
    FROM (SELECT *, unnest([strftime(update_ts, '%Y-%m-%d'), 'all']) AS period FROM feed)
    WHERE pk IS NOT NULL AND update_ts IS NOT NULL GROUP BY module, period""")

SPEND_OF_CHANGED_CONTRACTS = build_statement(
    "SELECT objectcode, o_contract_id FROM spend_objects SEMI JOIN seeds_contracts ON o_contract_id = contract_id"
)

JOIN_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS join_value, count(*) AS row_count,
        sum(count(*)) OVER () AS total_rows FROM {module} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for module, columns in JOIN_COLUMNS.items()
    for column in columns
)

EXACT_AFFECTED_SHARES = build_statement(
    build_closure_cte((LEDGER_ROWS, list(MODULES))),
    for_each_module(
        """
        SELECT '{module}' AS module, count(*) AS total_rows, 100 * count(pk) / nullif(count(*), 0) AS pct_affected
        FROM {module} LEFT JOIN affected ON affected.module = '{module}' AND pk = CAST({key} AS VARCHAR)"""
    ),
)

EXACT_STALE_SHARE = build_statement(f"""
    SELECT count(*) AS stored_rows,
        100 * (SELECT count(*) FROM billing_view AS stored ANTI JOIN current_billing_view AS fresh ON {_SAME_ROW})
            / nullif(count(*), 0) AS pct_stale
    FROM billing_view""")
