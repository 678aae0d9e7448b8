SELECT project_code, project_name, statement_no, vendor_name, approved_date, status_label, created_period,
       withholds_vat, created_date, converted_amount, vendor_tax_id, with_vat, invoice_period, company_id,
       cost_center, ap_posting_period, issued_at::DATE AS issued_date
FROM {accrual_combinations}
GROUP BY ALL
