SELECT DISTINCT subcontract_id, contract_no, company_id, project_code, project_name, legal_name,
       vendor_tax_id, vendor_name
FROM {linked_subcontracts}
