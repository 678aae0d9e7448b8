SELECT DISTINCT legal_name, project_code, company_id, contract_no, vendor_tax_id, vendor_name,
       contract_name, contract_seq, contract_status, retained_amount, returned_amount, period
FROM {retention_combinations}
