WITH balances AS (
    SELECT DISTINCT subcontract_id, retained_net - returned_net AS net, contract_rate
    FROM {retention_combinations}
),
latest AS (
    SELECT subcontract_id, fx_rate
    FROM statements
    WHERE created_at::DATE <= DATE '2020-01-31' AND fx_rate > 0
    QUALIFY row_number() OVER (PARTITION BY subcontract_id ORDER BY created_at DESC, fx_rate DESC) = 1
)
SELECT subcontract_id, net::DECIMAL(38, 4) AS net_balance, contract_rate,
       coalesce(fx_rate, contract_rate) AS closing_rate,
       (net * closing_rate)::DECIMAL(38, 10) AS revalued_balance,
       (net * (closing_rate - contract_rate))::DECIMAL(38, 10) AS fx_difference
FROM balances
LEFT JOIN latest USING (subcontract_id)
