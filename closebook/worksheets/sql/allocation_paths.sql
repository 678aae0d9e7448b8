SELECT DISTINCT inv.invoice_id, doc.folio, st.statement_no, st.statement_id, line.line_id,
       rtrim(alloc.cost_center, ' ') AS cost_center
FROM invoices inv
JOIN {posting_documents} doc ON doc.folio = rtrim(inv.folio, ' ')
LEFT JOIN statements st ON st.invoice_id = inv.invoice_id
LEFT JOIN statement_lines line ON line.statement_id = st.statement_id
LEFT JOIN line_allocations alloc ON alloc.statement_id = line.statement_id AND alloc.line_id = line.line_id
