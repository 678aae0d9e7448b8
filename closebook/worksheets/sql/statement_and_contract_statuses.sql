SELECT statement_id, subcontract_id, status_label, contract_status
FROM statements
JOIN (SELECT DISTINCT status_id, status_label FROM statuses) USING (status_id)
JOIN (
    SELECT DISTINCT subcontract_id, status_name AS contract_status FROM subcontracts JOIN statuses USING (status_id)
) USING (subcontract_id)
