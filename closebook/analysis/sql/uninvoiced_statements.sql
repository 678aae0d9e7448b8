SELECT DISTINCT statement_id, company_id, project_code, vendor_tax_id, created_at::DATE AS created_date,
       (DATE '2019-12-31' - created_date)::INTEGER AS age_days,
       (amount * fx_rate)::DECIMAL(32, 10) AS converted_amount
FROM statements
JOIN {contract_context} USING (subcontract_id)
ANTI JOIN invoices USING (invoice_id)
WHERE created_at::DATE <= DATE '2019-12-31' AND status_id IN (SELECT status_id FROM {accrual_statuses})
