SELECT statement_id, status_label, contract_no, legal_name, project_code
FROM statements
JOIN (SELECT DISTINCT status_id, status_label FROM statuses) USING (status_id)
JOIN (
    SELECT DISTINCT subcontract_id, contract_no, buyer.legal_name, rtrim(unit.project_code, ' ') AS project_code
    FROM subcontracts sub
    JOIN org_units unit ON unit.org_id = sub.org_id
    JOIN org_units buyer ON rtrim(buyer.tax_id, ' ') = rtrim(sub.buyer_tax_id, ' ')
) USING (subcontract_id)
