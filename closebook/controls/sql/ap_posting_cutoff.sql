SELECT DISTINCT invoice_id, doc.folio, strftime(issued_at, '%Y%m') AS invoice_period, posting_period, doc_amount,
       if(posting_period > '201912', 'posted_late', 'posted_early') AS finding
FROM invoices
JOIN {posting_documents} doc ON doc.folio = rtrim(invoices.folio, ' ')
WHERE regexp_full_match(posting_period, '[0-9]{4}(0[1-9]|1[0-2])')
  AND (invoice_period > '201912') <> (posting_period > '201912')
