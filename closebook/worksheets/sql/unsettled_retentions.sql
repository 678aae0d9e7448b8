SELECT subcontract_id, contract_no, (retained_net * fx_rate)::DECIMAL(32, 10) AS retained_amount,
       (returned_net * fx_rate)::DECIMAL(32, 10) AS returned_amount
FROM subcontracts
WHERE retained_net <> returned_net AND fx_rate <> 0
