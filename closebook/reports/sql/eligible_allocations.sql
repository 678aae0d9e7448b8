SELECT DISTINCT statement_id, subcontract_id, company_id, project_code, vendor_tax_id, cost_center,
       created_period, invoice_period, converted_amount
FROM {accrual_combinations}
