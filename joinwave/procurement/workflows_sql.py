"""DuckDB SQL reference queries for the workflow jobs."""

from joinwave.procurement.platform import MODULES
from joinwave.procurement.sql_parts import (
    AWARD_ROWS,
    BILLING_MODULES,
    BILLING_ROWS,
    LEDGER_ROWS,
    PAYEE_MODULES,
    PAYEE_ROWS,
    PORTFOLIO_MODULES,
    PORTFOLIO_ROWS,
    SOURCING_MODULES,
    SOURCING_ROWS,
    build_closure_cte,
    for_each_module,
    holds,
    build_statement,
)

_STEPS = """
    parsed AS MATERIALIZED (
        SELECT workflow,
            CASE WHEN json_valid(document) THEN
                CASE WHEN json_type(document) = 'OBJECT' THEN CAST(document AS JSON) END END AS body
        FROM workflow_docs),
    action_lists AS (SELECT workflow, json_extract(body, '$.AdditionalAttributes[*]') AS items FROM parsed),
    actions AS (
        SELECT workflow, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS action_pos, unnest(items) AS item
        FROM action_lists),
    step_lists AS (
        SELECT *, json_extract(item, '$.Steps[*]') AS items FROM actions WHERE (item ->> 'Action') = 'Join'),
    step_items AS (
        SELECT workflow, action_pos, item, unnest(items) AS step,
            CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS step_pos
        FROM step_lists),
    steps AS MATERIALIZED (
        SELECT workflow, action_pos, step_pos, item ->> 'Action' AS action, item ->> 'TargetName' AS target_name,
            step ->> 'LeftTable' AS left_table, CAST(step -> 'LeftColumnName' AS VARCHAR[]) AS left_columns,
            step ->> 'RightTable' AS right_table, CAST(step -> 'RightColumnName' AS VARCHAR[]) AS right_columns,
            step ->> 'JoinType' AS join_type
        FROM step_items)"""

_DEPENDENCIES = """
    direct AS MATERIALIZED (
        SELECT * FROM (SELECT workflow, target_name, unnest([left_table, right_table]) AS input_name FROM steps)
        WHERE target_name IS NOT NULL AND input_name IS NOT NULL),
    step_counts AS (SELECT workflow, count(*) AS step_count FROM steps GROUP BY workflow),
    paths(workflow, target_name, input_name, depth) AS (
        SELECT *, 1 FROM direct
        UNION
        SELECT paths.workflow, paths.target_name, direct.input_name, depth + 1
        FROM paths JOIN step_counts USING (workflow)
        JOIN direct ON direct.workflow = paths.workflow AND direct.target_name = paths.input_name
        WHERE depth < step_count),
    dependencies AS (SELECT workflow, target_name, input_name, min(depth) AS depth FROM paths GROUP BY ALL)"""

_CONFIGURED = {
    "portfolio": [(PORTFOLIO_ROWS, PORTFOLIO_MODULES)],
    "awards": [(AWARD_ROWS, PORTFOLIO_MODULES)],
    "ledger": [(LEDGER_ROWS, list(MODULES))],
    "split": [(SOURCING_ROWS, SOURCING_MODULES), (BILLING_ROWS, BILLING_MODULES)],
    "payees": [(PAYEE_ROWS, PAYEE_MODULES)],
}

# Join inputs of the ledger workflow: (action position, side, table, join key expression).
_LEDGER_INPUTS = [
    (0, "left", "projects", "p_supplier_id"),
    (0, "right", "supplier_profiles", "supplier_id"),
    (1, "left", "contracts", "contract_id || c_currency"),
    (1, "right", "spend_objects", "o_contract_id || o_currency"),
    (2, "left", "sourcing_view", "project_id"),
    (2, "right", "billing_view", "c_project_id"),
]

DOCUMENT_ACTIONS = build_statement(
    _STEPS,
    """
    SELECT workflow, body IS NOT NULL AS readable, action_pos, item ->> 'Action' AS action,
        item ->> 'TargetName' AS target_name,
        CASE WHEN json_type(item, '$.Steps') = 'ARRAY'
             THEN CAST(json_array_length(item, '$.Steps') AS INTEGER) END AS step_count
    FROM parsed LEFT JOIN actions USING (workflow)""",
)

JOIN_STEPS = build_statement(
    _STEPS,
    """
    SELECT * REPLACE (
        if(left_columns IS NULL, NULL, coalesce(array_to_string(left_columns, ','), '')) AS left_columns,
        if(right_columns IS NULL, NULL, coalesce(array_to_string(right_columns, ','), '')) AS right_columns)
    FROM steps""",
)

JOIN_KEY_PAIRS = build_statement(
    _STEPS,
    """
    SELECT workflow, action_pos, step_pos, CAST(generate_subscripts(left_columns, 1) - 1 AS INTEGER) AS pair_pos,
        target_name, left_table, unnest(left_columns) AS left_column, right_table, unnest(right_columns) AS right_column
    FROM steps WHERE len(left_columns) = len(right_columns)""",
)

DOCUMENT_PROBLEMS = build_statement(
    _STEPS,
    """first_made AS (
        SELECT workflow, target_name AS made, min([action_pos, step_pos]) AS made_at FROM steps GROUP BY ALL)""",
    """
    SELECT workflow, if(body IS NULL, 'unreadable', 'no_join') AS problem FROM parsed ANTI JOIN steps USING (workflow)
    UNION SELECT workflow, 'missing_name' FROM steps WHERE (target_name || left_table || right_table) IS NULL
    UNION SELECT workflow, 'bad_columns' FROM steps
        WHERE (len(left_columns) > 0 AND len(left_columns) = len(right_columns)
            AND list_count(left_columns || right_columns) = 2 * len(left_columns)) IS NOT TRUE
    UNION SELECT workflow, 'bad_join_type' FROM steps WHERE join_type NOT IN ('inner', 'left', 'right', 'full')
    UNION SELECT workflow, 'repeated_target' FROM steps JOIN first_made USING (workflow)
        WHERE made = target_name AND made_at < [action_pos, step_pos]
            AND left_table IS DISTINCT FROM made AND right_table IS DISTINCT FROM made
    UNION SELECT workflow, 'forward_reference' FROM steps JOIN first_made USING (workflow)
        WHERE made IN (left_table, right_table) AND made_at >= [action_pos, step_pos]""",
)

SOURCE_TABLES = build_statement(
    _STEPS,
    _DEPENDENCIES,
    """
    SELECT workflow, target_name, input_name AS source_table, depth FROM dependencies
    ANTI JOIN steps ON steps.workflow = dependencies.workflow AND steps.target_name = input_name""",
)

STALE_TARGETS = build_statement(
    _STEPS,
    _DEPENDENCIES,
    "changed AS (SELECT module AS input_name, count(*) AS seed_count FROM seeds GROUP BY module)",
    """
    SELECT workflow, target_name, CAST(count(*) AS INTEGER) AS changed_modules,
        CAST(sum(seed_count) AS BIGINT) AS changed_keys
    FROM dependencies JOIN changed USING (input_name) GROUP BY workflow, target_name""",
)

AFFECTED_KEYS_PER_WORKFLOW = build_statement(
    *[
        build_closure_cte(*sources, name=f"in_{name}")
        for name, sources in _CONFIGURED.items()
    ],
    " UNION ALL ".join(
        f"SELECT '{name}' AS workflow, * FROM in_{name}" for name in _CONFIGURED
    ),
)

IMPACTED_AWARD_ROWS = build_statement(
    build_closure_cte((AWARD_ROWS, PORTFOLIO_MODULES)),
    f"""
    SELECT project_id, p_name, p_status, contract_id, c_title, c_value, supplier_id, s_name, s_status
    FROM projects RIGHT JOIN (contracts JOIN supplier_profiles ON c_supplier_id = supplier_id)
        ON project_id = c_project_id
    WHERE {holds(PORTFOLIO_MODULES)}""",
)

AFFECTED_KEYS_THROUGH_STORED_SOURCING = build_statement(
    for_each_module(
        """known_{module} AS (
            FROM seeded_{module} UNION ALL BY NAME SELECT {key} FROM sourcing_view ANTI JOIN {module} USING ({key}))""",
        SOURCING_MODULES,
        separator=",",
    ),
    """reached_rows(module, pk, project_id, supplier_id, contract_id) AS (
        SELECT 'projects', project_id, project_id, supplier_id, contract_id FROM known_projects
        LEFT JOIN supplier_profiles ON p_supplier_id = supplier_id LEFT JOIN contracts ON project_id = c_project_id
        UNION
        SELECT 'supplier_profiles', supplier_id, project_id, supplier_id, contract_id FROM known_supplier_profiles
        LEFT JOIN projects ON p_supplier_id = supplier_id LEFT JOIN contracts ON project_id = c_project_id
        UNION
        SELECT 'contracts', contract_id, project_id, supplier_id, contract_id FROM seeded_contracts
        LEFT JOIN sourcing_view ON project_id = c_project_id)""",
    """pairs AS MATERIALIZED (
        SELECT module, pk, unnest(['projects', 'supplier_profiles', 'contracts']) AS next_module,
            unnest([project_id, supplier_id, contract_id]) AS next_pk
        FROM reached_rows)""",
    """affected(module, pk) AS (
        FROM seeds WHERE module != 'spend_objects'
        UNION SELECT next_module, next_pk FROM affected JOIN pairs USING (module, pk) WHERE next_pk IS NOT NULL)""",
    "SELECT * FROM affected",
)

LEDGER_INPUT_COUNTS = " UNION ALL ".join(
    f"""SELECT {action} AS action_pos, 0 AS step_pos, '{side}' AS side, '{table}' AS table_name,
        count(*) AS row_count, count({columns}) AS joinable_rows FROM {table}"""
    for action, side, table, columns in _LEDGER_INPUTS
)
