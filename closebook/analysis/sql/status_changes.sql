SELECT DISTINCT statement_id, status_id, changed_at
FROM status_history
WHERE statement_id IS NOT NULL AND status_id IS NOT NULL AND changed_at IS NOT NULL
