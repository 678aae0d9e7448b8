SELECT * REPLACE (rtrim(cost_center, ' ') AS cost_center)
FROM line_allocations
WHERE rtrim(cost_center, ' ') <> '05154'
