"""DuckDB reference queries for the jobs that find directly affected rows and keys."""

from joinwave.procurement.platform import MODULES
from joinwave.procurement.sql_parts import (
    LEDGER_ROWS,
    PORTFOLIO_MODULES,
    for_each_module,
    holds,
    build_neighbours_cte,
    build_statement,
)


def build_link_delta_cte(
    name: str, left: str, right: str, condition: str, prefix: str = "delta"
) -> str:
    """Build the ``<prefix>_<name>`` CTE for a link's delta.

    Each input's ``<prefix>_`` table is left-joined to the full opposite input, and the results are unioned.
    """
    return f"""{prefix}_{name} AS (
        SELECT * FROM {prefix}_{left} LEFT JOIN {right} ON {condition}
        UNION ALL BY NAME SELECT * FROM {prefix}_{right} LEFT JOIN {left} ON {condition})"""


_LEAD_JOIN_CONDITION = "p_supplier_id = supplier_id"
_PROJECT_JOIN_CONDITION = "project_id = c_project_id"
_CURRENCY_JOIN_CONDITION = "contract_id = o_contract_id AND c_currency = o_currency"

CONTRACT_KEY_PROJECTION = "SELECT contract_id, c_project_id, c_currency FROM contracts"

CHANGED_CONTRACTS = build_statement("SELECT * FROM delta_contracts")

CHANGED_SPEND = build_statement(
    "SELECT * FROM spend_objects SEMI JOIN seeds_spend_objects USING (objectcode)"
)

PREFILTER_COUNTS = build_statement(for_each_module("""
        SELECT '{module}' AS module, (SELECT count(*) FROM seeds_{module}) AS delta_count,
            (SELECT count(*) FROM delta_{module}) AS prefilter_count"""))

CHANGED_CONTRACTS_WITH_SPEND = build_statement(f"""
    SELECT contract_id, c_project_id, c_currency, spend_objects.*
    FROM delta_contracts LEFT JOIN spend_objects ON {_CURRENCY_JOIN_CONDITION}""")

CHANGED_SPEND_WITH_CONTRACTS = build_statement(f"""
    SELECT objectcode, o_contract_id, o_currency, contracts.*
    FROM delta_spend_objects LEFT JOIN contracts ON {_CURRENCY_JOIN_CONDITION}""")

SOURCING_DELTA = build_statement(
    build_link_delta_cte(
        "sourcing", "projects", "supplier_profiles", _LEAD_JOIN_CONDITION
    ),
    "SELECT DISTINCT project_id, p_supplier_id, supplier_id FROM delta_sourcing",
)

PORTFOLIO_DELTA = build_statement(
    build_link_delta_cte(
        "wide_sourcing", "projects", "supplier_profiles", _LEAD_JOIN_CONDITION
    ),
    build_link_delta_cte(
        "portfolio", "wide_sourcing", "contracts", _PROJECT_JOIN_CONDITION
    ),
    "SELECT DISTINCT project_id, supplier_id, contract_id FROM delta_portfolio",
)

AWARDS_DELTA = build_statement(
    "awarded AS (SELECT * FROM contracts FULL JOIN supplier_profiles ON c_supplier_id = supplier_id)",
    build_link_delta_cte(
        "awarded", "contracts", "supplier_profiles", "c_supplier_id = supplier_id"
    ),
    build_link_delta_cte("awards", "projects", "awarded", _PROJECT_JOIN_CONDITION),
    "SELECT DISTINCT project_id, contract_id, supplier_id FROM delta_awards",
)

LEDGER_DELTA = build_statement(
    f"billing AS (SELECT * FROM contracts FULL JOIN spend_objects ON {_CURRENCY_JOIN_CONDITION})",
    build_link_delta_cte(
        "wide_sourcing", "projects", "supplier_profiles", _LEAD_JOIN_CONDITION
    ),
    build_link_delta_cte(
        "billing", "contracts", "spend_objects", _CURRENCY_JOIN_CONDITION
    ),
    build_link_delta_cte("ledger", "wide_sourcing", "billing", _PROJECT_JOIN_CONDITION),
    "SELECT DISTINCT project_id, supplier_id, contract_id, objectcode FROM delta_ledger",
)

LEDGER_DELTA_FROM_STORED_INPUTS = build_statement(
    build_link_delta_cte(
        "sourcing_view", "projects", "supplier_profiles", _LEAD_JOIN_CONDITION
    ),
    build_link_delta_cte(
        "billing_view", "contracts", "spend_objects", _CURRENCY_JOIN_CONDITION
    ),
    build_link_delta_cte(
        "ledger", "sourcing_view", "billing_view", _PROJECT_JOIN_CONDITION
    ),
    "SELECT DISTINCT project_id, supplier_id, contract_id, objectcode FROM delta_ledger",
)

UNIONED_SOURCING_DIRECTIONS = build_statement(f"""
    SELECT project_id, p_supplier_id, p_budget, supplier_id
    FROM delta_projects LEFT JOIN supplier_profiles ON {_LEAD_JOIN_CONDITION}
    UNION ALL BY NAME
    SELECT supplier_id, s_country, project_id, p_supplier_id
    FROM delta_supplier_profiles LEFT JOIN projects ON {_LEAD_JOIN_CONDITION}""")

MERGED_SPENDING_DIRECTIONS = build_statement(
    build_link_delta_cte(
        "spending", "contracts", "spend_objects", "contract_id = o_contract_id"
    ),
    "SELECT DISTINCT contract_id, c_status, objectcode, o_contract_id, o_amount FROM delta_spending",
)

KEYS_OF_TOUCHED_ROWS = build_statement(
    f"touched AS (SELECT * FROM portfolio_view WHERE {holds(PORTFOLIO_MODULES, 'seeds')})",
    for_each_module(
        "SELECT DISTINCT '{module}' AS module, {key} AS pk FROM touched WHERE {key} IS NOT NULL",
        PORTFOLIO_MODULES,
    ),
)

ACCUMULATED_SUPPLIERS = build_statement("""
    SELECT supplier_id, false AS is_new FROM seeds_supplier_profiles
    UNION ALL
    SELECT DISTINCT supplier_id, true FROM supplier_profiles
    SEMI JOIN delta_spend_objects ON o_supplier_id = supplier_id
    ANTI JOIN seeds_supplier_profiles USING (supplier_id)""")

SEEDS_AND_LEDGER_NEIGHBOURS = build_statement(
    build_neighbours_cte("pairs", (LEDGER_ROWS, list(MODULES))),
    """
    SELECT module, pk, true AS is_seed FROM seeds
    UNION ALL
    SELECT *, false FROM (SELECT next_module, next_pk FROM seeds JOIN pairs USING (module, pk) EXCEPT FROM seeds)""",
)
