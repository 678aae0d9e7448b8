SELECT subcontract_id, (retained_net * fx_rate)::DECIMAL(32, 10) AS retained_amount,
       (returned_net * fx_rate)::DECIMAL(32, 10) AS returned_amount,
       ((retained_net - returned_net) * fx_rate)::DECIMAL(33, 10) AS balance
FROM subcontracts
