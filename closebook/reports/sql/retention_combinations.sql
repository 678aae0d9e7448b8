-- Every combination of rows that passes the retention rules.
SELECT sub.*, status.status_name AS contract_status, st.statement_id, st.created_at,
       (sub.retained_net * sub.contract_rate)::DECIMAL(32, 10) AS retained_amount,
       (sub.returned_net * sub.contract_rate)::DECIMAL(32, 10) AS returned_amount,
       strftime(st.created_at, '%Y%m') AS period
FROM {linked_subcontracts} sub
JOIN statuses status ON status.status_id = sub.contract_status_id
JOIN statements st ON st.subcontract_id = sub.subcontract_id
WHERE st.status_id IN (SELECT status_id FROM {retention_statuses})
  AND st.created_at::DATE <= DATE '2020-01-31'
  AND sub.retained_net <> sub.returned_net
  AND sub.contract_rate <> 0
