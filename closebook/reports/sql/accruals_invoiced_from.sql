WITH accrued AS (
    SELECT DISTINCT company_id, project_code, cost_center, converted_amount
    FROM {accrual_combinations}
    WHERE created_period = '201912' AND issued_at >= TIMESTAMP '2020-02-01'
)
SELECT ledger.*, accrued.converted_amount AS accrual_amount
FROM ledger
JOIN accrued
    ON accrued.company_id = rtrim(ledger.company_id, ' ')
   AND accrued.project_code = rtrim(ledger.project_code, ' ')
   AND accrued.cost_center = rtrim(ledger.cost_item, ' ')
WHERE ledger.posting_period = '201912'
