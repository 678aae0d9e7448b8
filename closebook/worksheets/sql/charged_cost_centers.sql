SELECT DISTINCT statement_id, rtrim(cost_center, ' ') AS cost_center FROM line_allocations
