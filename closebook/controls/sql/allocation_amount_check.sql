WITH placed AS (
    SELECT DISTINCT *
    FROM line_allocations
    SEMI JOIN statement_lines USING (statement_id, line_id)
    WHERE cost_center IS NOT NULL
)
SELECT statement_id, amount, count(cost_center) AS allocations,
       coalesce(sum(allocated_amount), 0) AS allocated_total, amount - allocated_total AS difference
FROM (SELECT DISTINCT statement_id, amount FROM statements)
LEFT JOIN placed USING (statement_id)
GROUP BY statement_id, amount
HAVING difference <> 0
