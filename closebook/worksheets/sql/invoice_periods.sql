SELECT invoice_id, strftime(issued_at, '%Y%m%d') AS issued_day, strftime(issued_at, '%Y%m') AS invoice_period
FROM invoices
