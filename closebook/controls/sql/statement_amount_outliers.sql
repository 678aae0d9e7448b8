WITH entries AS (
    SELECT DISTINCT statement_id, subcontract_id, (amount * fx_rate)::DECIMAL(32, 10) AS converted_amount
    FROM statements
    WHERE converted_amount > 0
),
medians AS (
    SELECT subcontract_id, count(*) AS entry_count,
           list(converted_amount ORDER BY converted_amount)[(entry_count + 1) // 2] AS median_amount
    FROM entries
    GROUP BY subcontract_id
)
SELECT statement_id, subcontract_id, converted_amount, median_amount, entry_count
FROM entries
JOIN medians USING (subcontract_id)
WHERE entry_count >= 5 AND converted_amount > 10 * median_amount
