"""DuckDB reference queries for the audit jobs."""

from joinwave.procurement.platform import PORTFOLIO_COLUMNS
from joinwave.procurement.sql_parts import (
    CUTOFF,
    PORTFOLIO_SELECT_LIST,
    PORTFOLIO_MODULES,
    PORTFOLIO_VIEW_CLOSURE,
    for_each_module,
    build_refresh_sql,
    build_statement,
)

_KEYS = ["project_id", "supplier_id", "contract_id"]
_KEY_LIST = ", ".join(_KEYS)

_EXISTING_KEYS = "real_keys AS ({})".format(
    for_each_module(
        "SELECT '{module}' AS module, CAST({key} AS VARCHAR) AS pk FROM {module}"
    )
)

_FOREIGN_KEYS = """pointers(column_name, module, pk) AS (
    SELECT 'p_supplier_id', 'supplier_profiles', p_supplier_id FROM projects
    UNION ALL SELECT 'c_supplier_id', 'supplier_profiles', c_supplier_id FROM contracts
    UNION ALL SELECT 'o_supplier_id', 'supplier_profiles', o_supplier_id FROM spend_objects
    UNION ALL SELECT 'c_project_id', 'projects', c_project_id FROM contracts
    UNION ALL SELECT 'c_parent_id', 'contracts', c_parent_id FROM contracts
    UNION ALL SELECT 'o_contract_id', 'contracts', o_contract_id FROM spend_objects)"""

_SNAPSHOTS = """snapshots AS (
    SELECT *, false AS is_new FROM portfolio_view UNION ALL SELECT *, true FROM current_portfolio_view)"""


def _build_value_sets_sql(projects_table: str, suppliers_table: str) -> str:
    return f"""(
        SELECT 'projects' AS module, project_id AS pk, list_sort(list(DISTINCT [p_supplier_id])) AS pointers,
            list_sort(list(DISTINCT [p_supplier_id, p_name, p_status, CAST(p_budget AS VARCHAR)])) AS state
        FROM {projects_table} WHERE project_id IS NOT NULL GROUP BY project_id
        UNION ALL
        SELECT 'supplier_profiles', supplier_id, [], list_sort(list(DISTINCT [s_name, s_country]))
        FROM {suppliers_table} WHERE supplier_id IS NOT NULL GROUP BY supplier_id)"""


_STATES = f"""earlier AS {_build_value_sets_sql("sourcing_view", "sourcing_view")},
    later AS {_build_value_sets_sql("projects", "supplier_profiles")}"""


def _build_drift_sql(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS compared_keys, count(*) FILTER (differs) AS changed_keys
        FROM (
            SELECT list_sort(list(DISTINCT [{column}]) FILTER (is_new))
                IS DISTINCT FROM list_sort(list(DISTINCT [{column}]) FILTER (NOT is_new)) AS differs
            FROM snapshots GROUP BY {_KEY_LIST} HAVING count(DISTINCT is_new) = 2)"""


def _build_fanout_sql(link_name: str, left: str, right: str, condition: str) -> str:
    def count_matches(source: str, target: str) -> str:
        return f"(SELECT (SELECT count(*) FROM {target} WHERE {condition}) AS partners FROM {source})"

    return f"""
        SELECT '{link_name}' AS link_name,
            (SELECT CAST(coalesce(sum(partners), 0) AS BIGINT) FROM {count_matches(left, right)}) AS matched_pairs,
            (SELECT count(*) FROM {count_matches(left, right)} WHERE partners = 0) AS unmatched_left,
            (SELECT count(*) FROM {count_matches(right, left)} WHERE partners = 0) AS unmatched_right,
            (SELECT coalesce(max(partners), 0) FROM {count_matches(left, right)}) AS max_left_fanout,
            (SELECT coalesce(max(partners), 0) FROM {count_matches(right, left)}) AS max_right_fanout"""


PAIRED_FINGERPRINTS = build_statement(f"""
    SELECT * FROM (
        SELECT contract_id AS contract_id_old, sha256(concat_ws('||', {PORTFOLIO_SELECT_LIST})) AS hashkey_old
        FROM portfolio_view)
    FULL JOIN (SELECT contract_id, sha256(concat_ws('||', {PORTFOLIO_SELECT_LIST})) AS hashkey FROM current_portfolio_view)
    ON contract_id_old = contract_id""")

CONTRACT_FINGERPRINTS = """
    SELECT texts[1] AS contract_id,
        sha256(array_to_string(texts, '||')) AS hashkey,
        sha256(array_to_string([coalesce(strlen(text) || ':' || text, '-') FOR text IN texts], '')) AS safe_hash
    FROM (SELECT list_value(*COLUMNS(*)) AS texts FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM contracts))"""

PORTFOLIO_DIFF = build_statement(
    _SNAPSHOTS,
    f"""
    SELECT {_KEY_LIST}, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
             WHEN list_sort(list(row({PORTFOLIO_SELECT_LIST})) FILTER (is_new))
                IS DISTINCT FROM list_sort(list(row({PORTFOLIO_SELECT_LIST})) FILTER (NOT is_new)) THEN 'changed'
             ELSE 'unchanged' END AS status
    FROM snapshots GROUP BY {_KEY_LIST}""",
)

COLUMN_DRIFT = build_statement(
    _SNAPSHOTS,
    " UNION ALL ".join(
        _build_drift_sql(column) for column in PORTFOLIO_COLUMNS if column not in _KEYS
    ),
)

REFRESH_MISMATCHES = build_statement(
    PORTFOLIO_VIEW_CLOSURE,
    f"refreshed AS ({build_refresh_sql('portfolio_view', 'current_portfolio_view', PORTFOLIO_MODULES)})",
    f"""
    SELECT {_KEY_LIST}, count(*) FILTER (surplus) AS surplus_rows, count(*) FILTER (NOT surplus) AS missing_rows
    FROM (
        SELECT *, true AS surplus FROM (FROM refreshed EXCEPT ALL FROM current_portfolio_view)
        UNION ALL SELECT *, false FROM (FROM current_portfolio_view EXCEPT ALL FROM refreshed))
    GROUP BY {_KEY_LIST}""",
)

CHANGE_KINDS = build_statement(
    _STATES,
    """
    SELECT module, pk,
        CASE WHEN earlier.state IS NULL AND later.state IS NULL THEN 'unknown'
             WHEN earlier.state IS NULL THEN 'inserted'
             WHEN later.state IS NULL THEN 'deleted'
             WHEN earlier.pointers IS DISTINCT FROM later.pointers THEN 'repointed'
             WHEN earlier.state IS DISTINCT FROM later.state THEN 'updated'
             ELSE 'unchanged' END AS kind
    FROM seeds LEFT JOIN earlier USING (module, pk) LEFT JOIN later USING (module, pk)
    WHERE module IN ('projects', 'supplier_profiles')""",
)

UNLOGGED_CHANGES = build_statement(
    _STATES,
    """differing AS (
        SELECT module, pk,
            CASE WHEN earlier.state IS NULL THEN 'inserted' WHEN later.state IS NULL THEN 'deleted'
                 ELSE 'updated' END AS kind
        FROM earlier FULL JOIN later USING (module, pk) WHERE earlier.state IS DISTINCT FROM later.state)""",
    """
    SELECT module, pk, kind, max(update_ts) AS last_ts, count(feed.pk) FILTER (update_ts IS NULL) AS undated_rows
    FROM differing ANTI JOIN seeds USING (module, pk) LEFT JOIN feed USING (module, pk)
    GROUP BY module, pk, kind""",
)

MISSING_LOGGED_KEYS = build_statement(
    _EXISTING_KEYS,
    _FOREIGN_KEYS,
    f"""ghosts AS (
        SELECT module, pk, max(update_ts) AS last_ts FROM feed ANTI JOIN real_keys USING (module, pk)
        WHERE pk IS NOT NULL GROUP BY module, pk HAVING last_ts >= {CUTOFF})""",
    """
    SELECT module, pk, last_ts, count(column_name) AS referring_rows
    FROM ghosts LEFT JOIN pointers USING (module, pk) GROUP BY module, pk, last_ts""",
)

DUPLICATE_KEYS = for_each_module("""
    SELECT '{module}' AS module, CAST({key} AS VARCHAR) AS pk, count(*) AS row_count,
        count(DISTINCT {module}) AS distinct_rows
    FROM {module} GROUP BY {key} HAVING row_count > 1""")

DANGLING_REFERENCES = build_statement(
    _EXISTING_KEYS,
    _FOREIGN_KEYS,
    """
    SELECT column_name, pk AS missing_key, count(*) AS row_count
    FROM pointers ANTI JOIN real_keys USING (module, pk) WHERE pk IS NOT NULL GROUP BY column_name, pk""",
)

KEY_COUNTS = " UNION ALL ".join(for_each_module(f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({{key}}) AS null_keys,
            count(DISTINCT {{key}}) + least(null_keys, 1) AS distinct_keys
        FROM {table}""") for table in ("{module}", "{log}"))

JOIN_FANOUT = " UNION ALL ".join(
    [
        _build_fanout_sql(
            "lead", "projects", "supplier_profiles", "p_supplier_id = supplier_id"
        ),
        _build_fanout_sql(
            "project", "projects", "contracts", "project_id = c_project_id"
        ),
        _build_fanout_sql(
            "award", "contracts", "supplier_profiles", "c_supplier_id = supplier_id"
        ),
        _build_fanout_sql(
            "billing",
            "contracts",
            "spend_objects",
            "contract_id = o_contract_id AND c_currency = o_currency",
        ),
        _build_fanout_sql(
            "category", "projects", "supplier_profiles", "p_category = s_category"
        ),
    ]
)
