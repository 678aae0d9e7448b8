SELECT stored.* REPLACE ((
    SELECT round(sum(retained_amount - returned_amount))::DECIMAL(25, 0)
    FROM {open_retentions} held
    WHERE held.company_id = rtrim(stored.company_id, ' ')
      AND held.project_code = rtrim(stored.project_code, ' ')
      AND held.period = stored.period
) AS retentions)
FROM {ledger_add_measures} stored
