SELECT *
FROM statements
SEMI JOIN status_history USING (statement_id, status_id)
WHERE statement_id IN (SELECT statement_id FROM statement_lines)
  AND subcontract_id IN (
      SELECT subcontract_id FROM subcontracts JOIN org_units ON rtrim(tax_id, ' ') = rtrim(buyer_tax_id, ' ')
  )
  AND invoice_id IN (
      SELECT invoice_id FROM invoices JOIN {posting_documents} doc ON doc.folio = rtrim(invoices.folio, ' ')
  )
