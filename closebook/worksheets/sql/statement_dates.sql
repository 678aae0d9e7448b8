SELECT statement_id, created_at, created_at::DATE AS created_date, approved_at::DATE AS approved_date
FROM statements
