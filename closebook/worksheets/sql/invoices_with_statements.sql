SELECT invoice_id, rtrim(folio, ' ') AS folio, statement_id, statement_no
FROM invoices
LEFT JOIN (SELECT DISTINCT invoice_id, statement_id, statement_no FROM statements) USING (invoice_id)
