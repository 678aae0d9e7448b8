WITH saved(report, company_id, amount) AS (
    SELECT 'accrual_detail', company_id, converted_amount FROM {accrual_detail}
    UNION ALL SELECT 'ledger_accruals', rtrim(company_id, ' '), accrual_amount FROM {ledger_accruals}
    UNION ALL SELECT 'ledger_retentions', ret_company_id, retained_amount - returned_amount FROM {ledger_retentions}
)
SELECT report, company_id, count(saved.report) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM unnest(['accrual_detail', 'ledger_accruals', 'ledger_retentions']) reports(report)
CROSS JOIN unnest(['0201', '0202', '0206']) companies(company_id)
LEFT JOIN saved USING (report, company_id)
GROUP BY ALL
