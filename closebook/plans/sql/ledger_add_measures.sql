SELECT *, NULL::DECIMAL(25, 0) AS provision_cost, NULL::DECIMAL(25, 0) AS statement_provisions,
       NULL::DECIMAL(25, 0) AS retentions
FROM ledger
