SELECT statement_id, min(created_at) AS created_at, min(issued_at) AS issued_at
FROM statements
JOIN invoices USING (invoice_id)
WHERE created_at IS NOT NULL AND issued_at IS NOT NULL
GROUP BY statement_id
