"""DuckDB reference queries for the view rebuild and refresh jobs."""

from joinwave.procurement.platform import MODULES
from joinwave.procurement.sql_parts import (
    BILLING_MODULES,
    BILLING_ROWS,
    LEDGER_ROWS,
    PORTFOLIO_CLOSURE,
    PORTFOLIO_SELECT_LIST,
    PORTFOLIO_MODULES,
    PORTFOLIO_VIEW_CLOSURE,
    SOURCING_SELECT_LIST,
    SOURCING_MODULES,
    SOURCING_ROWS,
    build_closure_cte,
    holds,
    build_refresh_sql,
    build_statement,
)

_VIEWS = {
    "sourcing_view": SOURCING_MODULES,
    "portfolio_view": PORTFOLIO_MODULES,
    "billing_view": BILLING_MODULES,
}

SOURCING_SOURCES = [
    (SOURCING_ROWS, SOURCING_MODULES),
    ("sourcing_view", SOURCING_MODULES),
]
BILLING_SOURCES = [(BILLING_ROWS, BILLING_MODULES), ("billing_view", BILLING_MODULES)]


def _build_row_counts_sql(view: str, keys: str = "affected") -> str:
    return f"""
        SELECT '{view}' AS view_name,
            (SELECT count(*) FROM {view} WHERE NOT {holds(_VIEWS[view], keys)}) AS kept_rows,
            (SELECT count(*) FROM {view} WHERE {holds(_VIEWS[view], keys)}) AS dropped_rows,
            (SELECT count(*) FROM current_{view} WHERE {holds(_VIEWS[view], keys)}) AS added_rows,
            (SELECT count(*) FROM current_{view}) AS current_rows"""


CURRENT_PORTFOLIO = build_statement("SELECT * FROM current_portfolio_view")

IMPACTED_PORTFOLIO_ROWS = build_statement(
    PORTFOLIO_CLOSURE, f"SELECT * FROM wide_portfolio WHERE {holds(PORTFOLIO_MODULES)}"
)

REFRESHED_PORTFOLIO = build_statement(
    PORTFOLIO_VIEW_CLOSURE,
    build_refresh_sql("portfolio_view", "current_portfolio_view", PORTFOLIO_MODULES),
)

PORTFOLIO_CHANGESET = build_statement(
    PORTFOLIO_VIEW_CLOSURE,
    f"dropped AS (FROM portfolio_view WHERE {holds(PORTFOLIO_MODULES)})",
    f"added AS (FROM current_portfolio_view WHERE {holds(PORTFOLIO_MODULES)})",
    f"""
    SELECT 'delete' AS operation, count(*) AS copies, {PORTFOLIO_SELECT_LIST}
    FROM (FROM dropped EXCEPT ALL FROM added) GROUP BY ALL
    UNION ALL
    SELECT 'insert', count(*), {PORTFOLIO_SELECT_LIST} FROM (FROM added EXCEPT ALL FROM dropped) GROUP BY ALL""",
)

REFRESHED_BILLING = build_statement(
    build_refresh_sql(
        "billing_view", "current_billing_view", BILLING_MODULES, keys="seeds"
    )
)

WIDENED_SOURCING = build_statement(
    build_closure_cte(*SOURCING_SOURCES),
    f"widened AS (SELECT {SOURCING_SELECT_LIST}, p_category, s_status FROM wide_sourcing)",
    build_refresh_sql("sourcing_view", "widened", SOURCING_MODULES),
)

JOINT_REFRESH_COUNTS = build_statement(
    build_closure_cte((LEDGER_ROWS, list(MODULES)), *_VIEWS.items()),
    f"SELECT * EXCLUDE (current_rows) FROM ({' UNION ALL '.join(map(_build_row_counts_sql, _VIEWS))})",
)

REFRESH_OR_REBUILD_CHOICES = build_statement(
    build_closure_cte(*SOURCING_SOURCES, name="in_sourcing"),
    build_closure_cte(*BILLING_SOURCES, name="in_billing"),
    f"counts AS ({_build_row_counts_sql('sourcing_view', 'in_sourcing')} UNION ALL {_build_row_counts_sql('billing_view', 'in_billing')})",
    """
    SELECT view_name, kept_rows + dropped_rows AS stored_rows, dropped_rows AS affected_rows,
        if(10 * affected_rows > stored_rows, 'rebuild', 'refresh') AS mode,
        if(mode = 'rebuild', current_rows, kept_rows + added_rows) AS result_rows
    FROM counts""",
)

REFRESHED_BILLING_MONTHS = build_statement(
    build_closure_cte(*BILLING_SOURCES),
    f"""versions AS (
        SELECT *, {holds(BILLING_MODULES)} AS impacted, NOT {holds(BILLING_MODULES)} AS stays FROM billing_view
        UNION ALL SELECT *, true, true FROM current_billing_view WHERE {holds(BILLING_MODULES)})""",
    """
    SELECT coalesce(strftime(o_posted_on, '%Y-%m'), 'unknown') AS posted_month, bool_or(impacted) AS rewritten,
        count(*) FILTER (stays) AS row_count, CAST(sum(o_amount) FILTER (stays) AS DECIMAL(24, 2)) AS total_amount
    FROM versions GROUP BY posted_month""",
)
