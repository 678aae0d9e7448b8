WITH population AS (
    SELECT statement_id, max(converted_amount) AS converted_amount
    FROM {eligible_allocations}
    GROUP BY ALL
    HAVING max(converted_amount) > 0
),
laid_out AS (SELECT *, sum(converted_amount) OVER (ORDER BY statement_id) AS running_total FROM population),
points AS (
    SELECT unnest(generate_series(25000000, floor(sum(converted_amount))::BIGINT, 100000000)) AS point
    FROM population
)
SELECT statement_id, converted_amount, running_total, count(*) AS hits
FROM laid_out
JOIN points ON point > running_total - converted_amount AND point <= running_total
GROUP BY ALL
