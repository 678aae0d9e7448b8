WITH vendors AS (
    SELECT company_id, created_period, vendor_tax_id,
           count(DISTINCT statement_id) AS statement_count, sum(converted_amount) AS accrued
    FROM (
        SELECT DISTINCT statement_id, company_id, created_period, vendor_tax_id, converted_amount
        FROM {eligible_allocations}
        WHERE vendor_tax_id IS NOT NULL AND converted_amount IS NOT NULL
    )
    GROUP BY ALL
)
SELECT company_id, created_period,
       row_number() OVER (
           PARTITION BY company_id, created_period ORDER BY accrued DESC, vendor_tax_id
       )::INTEGER AS vendor_rank,
       vendor_tax_id, statement_count, accrued
FROM vendors
QUALIFY vendor_rank <= 10
