-- Every combination of rows that passes the accrual rules, apart from those on the status.
SELECT sub.*, st.statement_id, st.statement_no, st.status_id, st.with_vat, st.recorded_at,
       st.created_at::DATE AS created_date, st.approved_at::DATE AS approved_date,
       strftime(st.created_at, '%Y%m') AS created_period,
       (st.amount * st.fx_rate)::DECIMAL(32, 10) AS converted_amount,
       if(rtrim(sub.vat_flag, ' ') = '0', 'SI', 'NO') AS withholds_vat,
       inv.issued_at, strftime(inv.issued_at, '%Y%m') AS invoice_period,
       inv.recorded_at AS invoice_recorded_at, doc.posting_period AS ap_posting_period,
       rtrim(alloc.cost_center, ' ') AS cost_center
FROM statements st
JOIN {linked_subcontracts} sub ON sub.subcontract_id = st.subcontract_id
JOIN invoices inv ON inv.invoice_id = st.invoice_id
JOIN {posting_documents} doc ON doc.folio = rtrim(inv.folio, ' ')
JOIN statement_lines line ON line.statement_id = st.statement_id
JOIN line_allocations alloc ON alloc.statement_id = line.statement_id AND alloc.line_id = line.line_id
WHERE strftime(st.created_at, '%Y%m') BETWEEN '201801' AND '202002'
  AND date_diff('month', st.created_at, inv.issued_at) <> 0
  AND st.with_vat = 1
  AND rtrim(alloc.cost_center, ' ') <> '05154'
