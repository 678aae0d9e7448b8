SELECT invoice_id, count(DISTINCT st.statement_id) AS statement_count,
       count(DISTINCT (line.statement_id, line.line_id)) FILTER (line.line_id IS NOT NULL) AS line_count,
       count(DISTINCT (line.statement_id, line.line_id)) FILTER (cost_center IS NOT NULL) AS allocated_lines,
       count(DISTINCT rtrim(cost_center, ' ')) AS center_count,
       CASE WHEN statement_count = 0 THEN 'no_statement' WHEN line_count = 0 THEN 'no_line'
            WHEN allocated_lines = 0 THEN 'no_allocation' WHEN allocated_lines < line_count THEN 'partial'
            ELSE 'complete' END AS trail
FROM invoices
LEFT JOIN statements st USING (invoice_id)
LEFT JOIN statement_lines line ON line.statement_id = st.statement_id
LEFT JOIN line_allocations alloc ON alloc.statement_id = line.statement_id AND alloc.line_id = line.line_id
GROUP BY invoice_id
