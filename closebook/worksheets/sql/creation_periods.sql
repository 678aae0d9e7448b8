SELECT statement_id, created_at, strftime(created_at, '%Y%m') AS created_period FROM statements
