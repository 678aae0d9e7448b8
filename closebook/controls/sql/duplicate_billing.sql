SELECT statement_id, subcontract_id, amount, lag(statement_id) OVER in_time AS previous_statement_id,
       (created_at::DATE - lag(created_at::DATE) OVER in_time)::INTEGER AS days_apart
FROM (
    SELECT statement_id, subcontract_id, amount, min(created_at) AS created_at
    FROM statements
    WHERE subcontract_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY subcontract_id, amount ORDER BY created_at, statement_id)
QUALIFY days_apart <= 7
