-- Every combination of a subcontract with its origin, unit, project and buyer, in a reporting company.
SELECT sub.subcontract_id, sub.contract_no, sub.contract_name, sub.contract_seq,
       sub.status_id AS contract_status_id, sub.vat_flag,
       sub.retained_net, sub.returned_net, sub.fx_rate AS contract_rate,
       rtrim(sub.vendor_tax_id, ' ') AS vendor_tax_id, origin.vendor_name, buyer.legal_name,
       rtrim(project.company_id, ' ') AS company_id, rtrim(project.project_code, ' ') AS project_code,
       project.project_name, project.project_status
FROM subcontracts sub
JOIN contract_origins origin ON origin.origin_id = sub.origin_id
JOIN org_units unit ON unit.org_id = sub.org_id
JOIN projects project ON rtrim(project.project_code, ' ') = rtrim(unit.project_code, ' ')
JOIN org_units buyer ON rtrim(buyer.tax_id, ' ') = rtrim(sub.buyer_tax_id, ' ')
WHERE rtrim(project.company_id, ' ') IN ('0201', '0202', '0206')
