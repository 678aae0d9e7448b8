WITH eligible AS {eligible_allocations},
per_statement AS (
    SELECT company_id, project_code, created_period,
           count(DISTINCT statement_id) AS statement_count, coalesce(sum(converted_amount), 0) AS accrued
    FROM (SELECT DISTINCT company_id, project_code, created_period, statement_id, converted_amount FROM eligible)
    GROUP BY ALL
),
per_center AS (
    SELECT company_id, project_code, created_period, coalesce(sum(converted_amount), 0) AS per_center_sum
    FROM (
        SELECT DISTINCT company_id, project_code, created_period, statement_id, cost_center, converted_amount
        FROM eligible
    )
    GROUP BY ALL
),
merged AS (
    SELECT company_id, project_code, created_period, coalesce(sum(converted_amount), 0) AS merged_sum
    FROM (SELECT DISTINCT company_id, project_code, created_period, cost_center, converted_amount FROM eligible)
    GROUP BY ALL
)
SELECT * FROM per_statement NATURAL JOIN per_center NATURAL JOIN merged
