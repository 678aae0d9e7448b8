SELECT doc.folio, invoice_id, doc_type, posting_period
FROM invoices
JOIN (
    SELECT DISTINCT folio, rtrim(doc_type, ' ') AS doc_type, posting_period FROM {payables_with_folio}
) doc ON doc.folio = rtrim(invoices.folio, ' ')
