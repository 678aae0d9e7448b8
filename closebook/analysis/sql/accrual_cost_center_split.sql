WITH eligible AS {eligible_allocations},
totals AS (
    SELECT statement_id, round(max(converted_amount))::DECIMAL(25, 0) AS statement_total
    FROM eligible
    WHERE converted_amount IS NOT NULL
    GROUP BY ALL
),
weights AS (
    SELECT statement_id, rtrim(cost_center, ' ') AS cost_center, sum(allocated_amount) AS weight
    FROM (SELECT DISTINCT * FROM line_allocations)
    GROUP BY ALL
),
laid_out AS (
    SELECT statement_id, cost_center, statement_total, weight, (weight * 10000)::HUGEINT AS own,
           sum(own) OVER (PARTITION BY statement_id ORDER BY cost_center) AS running,
           sum(own) OVER (PARTITION BY statement_id) AS overall
    FROM totals
    JOIN weights USING (statement_id)
    SEMI JOIN eligible USING (statement_id, cost_center)
    WHERE weight > 0
)
SELECT statement_id, cost_center, statement_total, weight,
       (statement_total::HUGEINT * running // overall
        - statement_total::HUGEINT * (running - own) // overall)::DECIMAL(25, 0) AS center_share
FROM laid_out
