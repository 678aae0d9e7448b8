SELECT DISTINCT project_code, project_name, statement_no, vendor_name, approved_date, status_label,
       created_period, withholds_vat, created_date, converted_amount, vendor_tax_id, with_vat,
       invoice_period, company_id, cost_center
FROM {accrual_combinations}
WHERE created_period = '201912'
