"""DuckDB reference queries for the propagation jobs."""

from joinwave.procurement.deltas_sql import build_link_delta_cte
from joinwave.procurement.platform import MODULES
from joinwave.procurement.sql_parts import (
    AWARD_ROWS,
    CUTOFF,
    LEDGER_ROWS,
    PAYEE_MODULES,
    PAYEE_ROWS,
    PORTFOLIO_CLOSURE,
    PORTFOLIO_MODULES,
    PORTFOLIO_ROWS,
    PORTFOLIO_VIEW_CLOSURE,
    build_closure_cte,
    build_distances_cte,
    for_each_module,
    build_neighbours_cte,
    build_statement,
)

_DOMESTIC_ROWS = """(seeded_projects FULL JOIN seeded_contracts ON project_id = c_project_id
    FULL JOIN seeded_supplier_profiles ON c_supplier_id = supplier_id AND p_country = s_country)"""

_CANDIDATE_ROWS = """(seeded_projects
    FULL JOIN seeded_supplier_profiles ON p_category = s_category AND p_country = s_country
    FULL JOIN seeded_contracts ON project_id = c_project_id)"""

_EXISTING_KEYS = "real_keys AS ({})".format(
    for_each_module(
        "SELECT DISTINCT '{module}' AS module, {key} AS pk FROM {module}",
        PORTFOLIO_MODULES,
    )
)


def _build_component_labels_cte(start_table: str) -> str:
    """Build the ``labels`` CTE: each key reachable from ``start_table`` via ``pairs``, with its minimum start key."""
    return f"""labels(module, pk, smallest) USING KEY (module, pk) AS (
        SELECT module, pk, [module, pk] FROM {start_table}
        UNION ALL
        SELECT next_module, next_pk, min(labels.smallest)
        FROM labels JOIN pairs USING (module, pk)
        LEFT JOIN recurring.labels AS known ON known.module = next_module AND known.pk = next_pk
        WHERE known.smallest IS NULL OR labels.smallest < known.smallest
        GROUP BY next_module, next_pk)"""


AFFECTED_PORTFOLIO_KEYS = build_statement(PORTFOLIO_CLOSURE, "SELECT * FROM affected")

AFFECTED_AWARD_KEYS = build_statement(
    build_closure_cte((AWARD_ROWS, PORTFOLIO_MODULES)), "SELECT * FROM affected"
)

AFFECTED_LEDGER_KEYS = build_statement(
    build_closure_cte((LEDGER_ROWS, list(MODULES))), "SELECT * FROM affected"
)

AFFECTED_DOMESTIC_KEYS = build_statement(
    build_closure_cte((_DOMESTIC_ROWS, PORTFOLIO_MODULES)), "SELECT * FROM affected"
)

AFFECTED_CANDIDATE_KEYS = build_statement(
    build_closure_cte((_CANDIDATE_ROWS, PORTFOLIO_MODULES)), "SELECT * FROM affected"
)

AFFECTED_AMENDMENTS = build_statement(
    """amendments AS (
        SELECT contract_id AS child, c_parent_id AS parent FROM contracts
        WHERE c_parent_id IN (SELECT contract_id FROM seeded_contracts))""",
    "ties(contract_id, other) AS (FROM amendments UNION SELECT parent, child FROM amendments)",
    "affected(contract_id) AS (FROM seeds_contracts UNION SELECT other FROM affected JOIN ties USING (contract_id))",
    "SELECT contract_id, contract_id IN (FROM seeds_contracts) AS is_seed FROM affected",
)

FORMER_PARTNERS = build_statement(
    PORTFOLIO_VIEW_CLOSURE,
    build_closure_cte((PORTFOLIO_ROWS, PORTFOLIO_MODULES), name="narrow"),
    _EXISTING_KEYS,
    """
    SELECT module, pk, real_keys.pk IS NOT NULL AS still_exists
    FROM (FROM affected EXCEPT FROM narrow) LEFT JOIN real_keys USING (module, pk)""",
)

SKIPPED_SHARES = build_statement(
    PORTFOLIO_CLOSURE,
    for_each_module(
        """
        SELECT '{module}' AS module, count(*) AS total_rows, count(pk) AS affected_rows,
            CAST(100 AS DOUBLE) * (total_rows - affected_rows) / nullif(total_rows, 0) AS pct_skipped
        FROM {module} LEFT JOIN affected ON affected.module = '{module}' AND pk = {key}""",
        PORTFOLIO_MODULES,
    ),
)

PUBLISHED_RESULTS = build_statement(
    PORTFOLIO_CLOSURE,
    for_each_module(
        """final_{module} AS (
            SELECT * FROM seeded_{module} WHERE {key} IN (SELECT pk FROM affected WHERE module = '{module}'))""",
        PORTFOLIO_MODULES,
        separator=",",
    ),
    build_link_delta_cte(
        "wide_sourcing",
        "projects",
        "supplier_profiles",
        "p_supplier_id = supplier_id",
        prefix="final",
    ),
    build_link_delta_cte(
        "portfolio",
        "wide_sourcing",
        "contracts",
        "project_id = c_project_id",
        prefix="final",
    ),
    """
    SELECT DISTINCT 'merged_portfolio' AS result_name, project_id, supplier_id, contract_id FROM final_portfolio
    UNION SELECT 'merged_sourcing', project_id, supplier_id, NULL FROM final_wide_sourcing
    UNION SELECT 'projects', project_id, NULL, NULL FROM final_projects
    UNION SELECT 'supplier_profiles', NULL, supplier_id, NULL FROM final_supplier_profiles
    UNION SELECT 'contracts', NULL, NULL, contract_id FROM final_contracts""",
)

DAILY_AFFECTED_KEYS = build_statement(
    f"""daily_seeds AS (
        SELECT DISTINCT CAST(update_ts AS DATE) AS batch_day, module, pk FROM feed
        WHERE pk IS NOT NULL AND update_ts >= {CUTOFF} AND module != 'spend_objects')""",
    _EXISTING_KEYS,
    """pointers(module, pk, next_module, next_pk) AS (
        SELECT 'projects', project_id, 'supplier_profiles', p_supplier_id FROM projects
        UNION SELECT 'contracts', contract_id, 'projects', c_project_id FROM contracts)""",
    # A key missing from its source table only matters on days when it is a seed, so it needs no incoming edges.
    """pairs AS MATERIALIZED (
        SELECT * FROM (FROM pointers UNION SELECT next_module, next_pk, module, pk FROM pointers) AS either
        SEMI JOIN real_keys ON real_keys.module = next_module AND real_keys.pk = next_pk)""",
    """affected(batch_day, module, pk) AS (
        FROM daily_seeds UNION SELECT batch_day, next_module, next_pk FROM affected JOIN pairs USING (module, pk))""",
    "SELECT * FROM affected",
)

PAYEE_KEYS_BY_ROUND = build_statement(
    build_distances_cte(PAYEE_ROWS, PAYEE_MODULES),
    "SELECT module, pk, hops AS found_round FROM distances",
)

KEY_GROWTH = build_statement(
    build_distances_cte(AWARD_ROWS, PORTFOLIO_MODULES),
    """numbers AS (
        SELECT CAST(unnest(generate_series(1, coalesce(max(hops), 0) + 1)) AS INTEGER) AS round_no FROM distances)""",
    for_each_module(
        """
        SELECT round_no, '{module}' AS module, count(*) FILTER (hops < round_no) AS old_count,
            count(hops) AS new_count, new_count > old_count AS grew
        FROM numbers LEFT JOIN distances ON distances.module = '{module}' AND hops <= round_no
        GROUP BY round_no""",
        PORTFOLIO_MODULES,
    ),
)

IMPACT_PATHS = build_statement(
    build_distances_cte(AWARD_ROWS, PORTFOLIO_MODULES),
    """parents AS MATERIALIZED (
        SELECT later.module, later.pk, later.hops, min([earlier.module, earlier.pk]) AS via
        FROM distances AS later JOIN pairs USING (module, pk)
        JOIN distances AS earlier
            ON earlier.module = next_module AND earlier.pk = next_pk AND earlier.hops = later.hops - 1
        GROUP BY ALL)""",
    """paths(module, pk, hops, via_module, via_pk, seed_module, seed_pk) AS (
        SELECT module, pk, hops, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), module, pk FROM distances WHERE hops = 0
        UNION ALL
        SELECT parents.module, parents.pk, parents.hops, via[1], via[2], seed_module, seed_pk
        FROM paths JOIN parents ON via[1] = paths.module AND via[2] = paths.pk)""",
    "SELECT * FROM paths",
)

SEED_REACH = build_statement(
    build_neighbours_cte("pairs", (AWARD_ROWS, PORTFOLIO_MODULES)),
    "own_seeds AS (FROM seeds WHERE module != 'spend_objects')",
    _build_component_labels_cte("own_seeds"),
    """reach AS (
        SELECT smallest,
            count(*) FILTER (module = 'projects') AS reached_projects,
            count(*) FILTER (module = 'supplier_profiles') AS reached_suppliers,
            count(*) FILTER (module = 'contracts') AS reached_contracts,
            count(own_seeds.pk) AS reached_seeds
        FROM labels LEFT JOIN own_seeds USING (module, pk) GROUP BY smallest)""",
    "SELECT * EXCLUDE (smallest) FROM own_seeds JOIN labels USING (module, pk) JOIN reach USING (smallest)",
)

KEY_COMPONENTS = build_statement(
    build_neighbours_cte(
        "pairs", (AWARD_ROWS.replace("seeded_", ""), PORTFOLIO_MODULES)
    ),
    _EXISTING_KEYS,
    _build_component_labels_cte("real_keys"),
    """
    SELECT module, pk, smallest[1] AS group_module, smallest[2] AS group_pk,
        count(*) OVER (PARTITION BY smallest) AS group_size
    FROM labels""",
)
