SELECT statement_id, invoice_id, strftime(created_at, '%Y%m') AS created_period, invoice_period
FROM statements
JOIN (SELECT DISTINCT invoice_id, strftime(issued_at, '%Y%m') AS invoice_period FROM invoices) USING (invoice_id)
WHERE created_period <> invoice_period
