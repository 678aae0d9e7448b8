WITH owed AS (
    SELECT DISTINCT 'accrual' AS kind, statement_id AS id, company_id, vendor_tax_id,
           converted_amount AS gross, 0::DECIMAL(32, 10) AS given_back
    FROM {eligible_allocations}
    WHERE created_period <= '201912' AND invoice_period > '201912'
    UNION
    SELECT 'retention', subcontract_id, company_id, vendor_tax_id, retained_amount, returned_amount
    FROM {retention_combinations}
)
SELECT company_id, vendor_tax_id,
       coalesce(sum(gross) FILTER (kind = 'accrual'), 0) AS accrued,
       coalesce(sum(gross - given_back) FILTER (kind = 'retention'), 0) AS retention_balance,
       coalesce(sum(gross - given_back), 0) AS exposure
FROM owed
GROUP BY ALL
