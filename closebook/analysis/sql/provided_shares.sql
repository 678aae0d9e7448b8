WITH waiting AS (
    SELECT * FROM {eligible_allocations} WHERE created_period = '201912' AND invoice_period > '201912'
),
owners AS (
    SELECT statement_id, company_id, project_code, vendor_tax_id, invoice_period,
           round(max(converted_amount) OVER (PARTITION BY statement_id))::HUGEINT AS total
    FROM waiting
    QUALIFY row_number() OVER (
        PARTITION BY statement_id ORDER BY company_id, project_code, vendor_tax_id NULLS FIRST, invoice_period
    ) = 1
),
weights AS (
    SELECT statement_id, rtrim(cost_center, ' ') AS cost_center, (sum(allocated_amount) * 10000)::HUGEINT AS weight
    FROM (SELECT DISTINCT * FROM line_allocations)
    GROUP BY ALL
),
laid_out AS (
    SELECT *, sum(weight) OVER (PARTITION BY statement_id ORDER BY cost_center) AS running,
           sum(weight) OVER (PARTITION BY statement_id) AS overall
    FROM owners
    JOIN weights USING (statement_id)
    SEMI JOIN waiting USING (statement_id, cost_center)
    WHERE weight > 0 AND total IS NOT NULL
)
SELECT statement_id, company_id, project_code, vendor_tax_id, invoice_period, cost_center,
       (total * running // overall - total * (running - weight) // overall)::DECIMAL(25, 0) AS center_share
FROM laid_out
