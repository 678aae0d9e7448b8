WITH at_close AS (
    SELECT statement_id, status_id
    FROM status_history
    WHERE status_id IS NOT NULL AND changed_at < TIMESTAMP '2020-01-01'
    QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY changed_at DESC, status_id DESC) = 1
)
SELECT DISTINCT project_code, project_name, statement_no, vendor_name, approved_date, status_label,
       created_period, withholds_vat, created_date, converted_amount, vendor_tax_id, with_vat,
       invoice_period, company_id, cost_center
FROM {accrual_candidates} candidate
JOIN at_close ON at_close.statement_id = candidate.statement_id
JOIN {accrual_statuses} status ON status.status_id = at_close.status_id
WHERE created_period = '201912'
