SELECT line.statement_id, line.line_id, rtrim(cost_center, ' ') AS cost_center,
       count(alloc.line_id) AS allocations, coalesce(sum(allocated_amount), 0) AS allocated_total
FROM (SELECT DISTINCT statement_id, line_id FROM statement_lines) line
LEFT JOIN (SELECT DISTINCT * FROM line_allocations) alloc USING (statement_id, line_id)
GROUP BY ALL
