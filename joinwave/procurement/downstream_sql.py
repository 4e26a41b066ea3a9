"""DuckDB reference queries for the portfolio view's downstream replica and history table."""

from joinwave.procurement.platform import PORTFOLIO_COLUMNS

_COLUMNS = ", ".join(PORTFOLIO_COLUMNS)

# Recursively compute each row's running count after every version that changes it.
_RUNNING_COUNTS = f"""
WITH RECURSIVE changes AS (
    SELECT DISTINCT {_COLUMNS}, version, operation, copies FROM portfolio_changes
    WHERE version > 0 AND copies > 0 AND operation IN ('delete', 'insert')
    UNION ALL
    SELECT {_COLUMNS}, 0, 'insert', 1 FROM portfolio_view
), steps AS MATERIALIZED (
    SELECT {_COLUMNS}, version,
           sum(if(operation = 'delete', copies, 0))::BIGINT AS deleted,
           sum(if(operation = 'insert', copies, 0))::BIGINT AS inserted,
           dense_rank() OVER (ORDER BY {_COLUMNS}) AS row_id,
           row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY version) AS step
    FROM changes GROUP BY {_COLUMNS}, version
), walk AS (
    SELECT row_id, step, 0::BIGINT AS held, inserted AS copies FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.row_id, steps.step, copies, greatest(copies - deleted, 0) + inserted
    FROM walk JOIN steps ON steps.row_id = walk.row_id AND steps.step = walk.step + 1
), counts AS (
    SELECT * FROM steps JOIN walk USING (row_id, step)
)"""

MERGED_COPY = f"""{_RUNNING_COUNTS}
SELECT * FROM (
    SELECT {_COLUMNS}, arg_max(copies, version) AS copies, sum(greatest(deleted - held, 0))::BIGINT AS missed_deletes
    FROM counts GROUP BY {_COLUMNS}
) WHERE copies > 0 OR missed_deletes > 0
"""

ROW_VALIDITY_INTERVALS = f"""{_RUNNING_COUNTS}
SELECT {_COLUMNS}, copies, version AS valid_from, lead(version) OVER (PARTITION BY row_id ORDER BY version) AS valid_to
FROM counts WHERE copies != held QUALIFY copies > 0
"""
