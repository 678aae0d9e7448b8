SELECT statement_id, status_id, changed_at
FROM statements
JOIN (SELECT DISTINCT * FROM status_history) USING (statement_id, status_id)
