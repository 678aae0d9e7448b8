SELECT * FROM ledger WHERE posting_period = '201912'
