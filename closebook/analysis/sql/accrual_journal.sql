WITH shares AS {provided_shares},
accrued(company_id, project_code, invoice_period, account, cost_center, vendor_tax_id, amount) AS (
    SELECT company_id, project_code, invoice_period, 'cost', cost_center, NULL, center_share FROM shares
    UNION ALL
    SELECT company_id, project_code, invoice_period, 'liability', NULL, vendor_tax_id, -center_share FROM shares
),
lines AS (
    SELECT '201912' AS period, 'accrual' AS entry, * FROM accrued
    UNION ALL
    SELECT invoice_period, 'reversal', * REPLACE (-amount AS amount) FROM accrued
)
SELECT company_id, project_code, period, entry, account, cost_center, vendor_tax_id,
       greatest(sum(amount), 0)::DECIMAL(25, 0) AS debit, greatest(-sum(amount), 0)::DECIMAL(25, 0) AS credit
FROM lines
GROUP BY ALL
HAVING sum(amount) <> 0
