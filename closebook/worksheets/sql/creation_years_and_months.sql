SELECT statement_id, strftime(created_at, '%Y') AS created_year, strftime(created_at, '%m') AS created_month,
       strftime(created_at, '%Y%m') AS created_period
FROM statements
