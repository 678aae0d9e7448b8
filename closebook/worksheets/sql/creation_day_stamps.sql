SELECT statement_id, strftime(created_at, '%Y%m%d') AS created_day FROM statements
