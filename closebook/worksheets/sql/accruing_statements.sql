SELECT statement_id, statement_no, status_id, status_label
FROM statements
JOIN (SELECT DISTINCT status_id, status_label FROM {accrual_statuses}) USING (status_id)
