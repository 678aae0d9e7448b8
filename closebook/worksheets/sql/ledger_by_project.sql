SELECT * FROM ledger ORDER BY project_code NULLS FIRST
