SELECT ledger.*,
       held.* RENAME (project_code AS ret_project_code, company_id AS ret_company_id, period AS ret_period)
FROM ledger
JOIN {open_retentions} held
    ON held.company_id = rtrim(ledger.company_id, ' ')
   AND held.project_code = rtrim(ledger.project_code, ' ')
   AND held.period = ledger.period
