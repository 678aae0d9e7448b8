SELECT statement_id, line_id, cost_center
FROM statement_lines
LEFT JOIN (
    SELECT DISTINCT statement_id, line_id, rtrim(cost_center, ' ') AS cost_center FROM line_allocations
) USING (statement_id, line_id)
