"""Shared common table expressions (CTEs) for the platform's DuckDB reference queries.

They are written for clarity rather than performance, and share no logic with the Spark jobs
that they validate.
"""

from __future__ import annotations

from collections.abc import Sequence

from joinwave.procurement.platform import (
    BILLING_COLUMNS,
    CONTRACTS,
    LAST_REFRESH,
    MODULES,
    PORTFOLIO_COLUMNS,
    PROJECTS,
    SOURCING_COLUMNS,
    SPEND,
    SUPPLIERS,
)

CUTOFF = f"TIMESTAMP '{LAST_REFRESH}'"

SOURCING_MODULES = [PROJECTS, SUPPLIERS]
PORTFOLIO_MODULES = [PROJECTS, SUPPLIERS, CONTRACTS]
BILLING_MODULES = [CONTRACTS, SPEND]
PAYEE_MODULES = [CONTRACTS, SPEND, SUPPLIERS]

SOURCING_SELECT_LIST = ", ".join(SOURCING_COLUMNS)
PORTFOLIO_SELECT_LIST = ", ".join(PORTFOLIO_COLUMNS)
BILLING_SELECT_LIST = ", ".join(BILLING_COLUMNS)

# The platform's joins, expressed as full outer joins over modules that include key-only rows.
SOURCING_ROWS = "(seeded_projects FULL JOIN seeded_supplier_profiles ON p_supplier_id = supplier_id)"
PORTFOLIO_ROWS = (
    f"({SOURCING_ROWS} FULL JOIN seeded_contracts ON project_id = c_project_id)"
)
SPENDING_ROWS = (
    "(seeded_contracts FULL JOIN seeded_spend_objects ON contract_id = o_contract_id)"
)
PAYEE_ROWS = f"({SPENDING_ROWS} FULL JOIN seeded_supplier_profiles ON o_supplier_id = supplier_id)"
BILLING_ROWS = """(seeded_contracts FULL JOIN seeded_spend_objects
    ON contract_id = o_contract_id AND c_currency = o_currency)"""
LEDGER_ROWS = f"({SOURCING_ROWS} FULL JOIN {BILLING_ROWS} ON project_id = c_project_id)"
AWARD_ROWS = """(seeded_projects FULL JOIN
    (seeded_contracts FULL JOIN seeded_supplier_profiles ON c_supplier_id = supplier_id)
    ON project_id = c_project_id)"""


def for_each_module(
    template: str,
    modules: Sequence[str] = tuple(MODULES),
    separator: str = " UNION ALL ",
) -> str:
    """Render the template with each module's ``{module}``, ``{key}`` and ``{log}``, joined by ``separator``."""
    fragments = [
        template.format(module=name, key=MODULES[name].key, log=MODULES[name].log)
        for name in modules
    ]
    return separator.join(fragments)


_FEED = for_each_module(
    "SELECT '{module}' AS module, CAST({key} AS VARCHAR) AS pk, update_ts FROM {log}"
)

_PER_MODULE_CTES = for_each_module(
    f"""
    seeds_{{module}} AS (SELECT DISTINCT {{key}} FROM {{log}} WHERE {{key}} IS NOT NULL AND update_ts >= {CUTOFF}),
    delta_{{module}} AS (SELECT * FROM seeds_{{module}} LEFT JOIN {{module}} USING ({{key}})),
    seeded_{{module}} AS (
        SELECT * FROM {{module}}
        UNION ALL BY NAME SELECT * FROM seeds_{{module}} ANTI JOIN {{module}} USING ({{key}}))""",
    separator=",",
)

_COMMON_CTES = f"""
    feed AS ({_FEED}),
    seeds AS (SELECT DISTINCT module, pk FROM feed WHERE pk IS NOT NULL AND update_ts >= {CUTOFF}),
    {_PER_MODULE_CTES},
    wide_sourcing AS (SELECT * FROM projects FULL JOIN supplier_profiles ON p_supplier_id = supplier_id),
    wide_portfolio AS (SELECT * FROM wide_sourcing LEFT JOIN contracts ON project_id = c_project_id),
    current_sourcing_view AS (SELECT {SOURCING_SELECT_LIST} FROM wide_sourcing),
    current_portfolio_view AS (SELECT {PORTFOLIO_SELECT_LIST} FROM wide_portfolio),
    current_billing_view AS (
        SELECT {BILLING_SELECT_LIST} FROM contracts JOIN spend_objects
        ON contract_id = o_contract_id AND c_currency = o_currency)"""


def build_statement(*parts: str) -> str:
    """Build a statement from the shared CTEs and ``parts``: any extra CTEs followed by the final query."""
    *ctes, query = parts
    return "WITH RECURSIVE" + ",\n".join([_COMMON_CTES, *ctes]) + "\n" + query


def build_neighbours_cte(name: str, *sources: tuple[str, Sequence[str]]) -> str:
    """Build the CTE ``name``: edges between keys that share a row in any ``(relation, modules)`` source."""
    edge_queries = [
        f"""SELECT '{src}', CAST({MODULES[src].key} AS VARCHAR), '{dst}', CAST({MODULES[dst].key} AS VARCHAR)
            FROM {name}_rows_{index} WHERE {MODULES[src].key} IS NOT NULL AND {MODULES[dst].key} IS NOT NULL"""
        for index, (_, modules) in enumerate(sources)
        for src in modules
        for dst in modules
        if src != dst
    ]
    source_ctes = [
        f"{name}_rows_{index} AS MATERIALIZED (SELECT DISTINCT {for_each_module('{key}', modules, ', ')} FROM {relation})"
        for index, (relation, modules) in enumerate(sources)
    ]
    return ",\n".join(
        [
            *source_ctes,
            f"{name}(module, pk, next_module, next_pk) AS MATERIALIZED ({' UNION '.join(edge_queries)})",
        ]
    )


def build_closure_cte(
    *sources: tuple[str, Sequence[str]], name: str = "affected"
) -> str:
    """Build the transitive closure CTE ``name``: the source modules' seeds and all keys reachable from them."""
    modules = ", ".join(
        sorted({f"'{module}'" for _, modules in sources for module in modules})
    )
    return f"""{build_neighbours_cte(f"{name}_pairs", *sources)},
    {name}(module, pk) AS (
        SELECT module, pk FROM seeds WHERE module IN ({modules})
        UNION SELECT next_module, next_pk FROM {name} JOIN {name}_pairs USING (module, pk))"""


def build_distances_cte(relation: str, modules: Sequence[str]) -> str:
    """Build the CTEs ``pairs`` (edges) and ``distances`` (each reachable key's minimum ``hops`` from a seed)."""
    return f"""{build_neighbours_cte("pairs", (relation, modules))},
    distances(module, pk, hops) USING KEY (module, pk) AS (
        SELECT module, pk, 0 FROM seeds WHERE module IN ({for_each_module("'{module}'", modules, ", ")})
        UNION ALL
        SELECT DISTINCT next_module, next_pk, hops + 1
        FROM distances JOIN pairs USING (module, pk)
        ANTI JOIN recurring.distances AS known ON known.module = next_module AND known.pk = next_pk)"""


def holds(modules: Sequence[str], keys: str = "affected") -> str:
    """Build a predicate matching rows whose key for any of ``modules`` is in the ``keys`` table."""
    template = f"coalesce(CAST({{key}} AS VARCHAR) IN (SELECT pk FROM {keys} WHERE module = '{{module}}'), false)"
    return f"({for_each_module(template, modules, ' OR ')})"


def build_refresh_sql(
    stored_view: str, current_view: str, modules: Sequence[str], keys: str = "affected"
) -> str:
    """Build a query that unions the stored rows not matching ``keys`` with the current rows that do."""
    return f"""SELECT * FROM {stored_view} WHERE NOT {holds(modules, keys)}
        UNION ALL BY NAME SELECT * FROM {current_view} WHERE {holds(modules, keys)}"""


PORTFOLIO_CLOSURE = build_closure_cte((PORTFOLIO_ROWS, PORTFOLIO_MODULES))
PORTFOLIO_VIEW_CLOSURE = build_closure_cte(
    (PORTFOLIO_ROWS, PORTFOLIO_MODULES), ("portfolio_view", PORTFOLIO_MODULES)
)
