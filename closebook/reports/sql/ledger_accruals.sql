SELECT ledger.*, accrued.converted_amount AS accrual_amount
FROM ledger
JOIN {accrual_amounts} accrued
    ON accrued.company_id = rtrim(ledger.company_id, ' ')
   AND accrued.project_code = rtrim(ledger.project_code, ' ')
   AND accrued.cost_item = rtrim(ledger.cost_item, ' ')
WHERE ledger.posting_period = '201912' AND accrued.created_period = '201912'
