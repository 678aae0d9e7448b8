SELECT subcontract_id, company_id, project_code, fx_rate, count(movement_id) AS movement_count,
       coalesce(sum(withheld), 0) AS withheld_total, coalesce(sum(returned), 0) AS returned_total,
       withheld_total - returned_total AS net_balance, net_balance::DECIMAL(26, 4) * fx_rate AS balance
FROM (SELECT DISTINCT subcontract_id, company_id, project_code, contract_rate AS fx_rate FROM {linked_subcontracts})
LEFT JOIN (FROM {current_movements} WHERE moved_at::DATE <= DATE '2020-01-31') USING (subcontract_id)
GROUP BY subcontract_id, company_id, project_code, fx_rate
