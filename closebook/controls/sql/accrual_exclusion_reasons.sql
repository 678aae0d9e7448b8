WITH in_window AS (SELECT * FROM statements WHERE strftime(created_at, '%Y%m') BETWEEN '201801' AND '202002'),
taxed AS (SELECT * FROM in_window WHERE with_vat = 1),
listed AS (SELECT * FROM taxed SEMI JOIN {accrual_statuses} USING (status_id)),
logged AS (SELECT * FROM listed SEMI JOIN status_history USING (statement_id, status_id)),
contracted AS (SELECT * FROM logged SEMI JOIN {linked_subcontracts} USING (subcontract_id)),
allocated AS (
    SELECT *
    FROM contracted
    WHERE statement_id IN (
        SELECT statement_id
        FROM statement_lines
        JOIN line_allocations USING (statement_id, line_id)
        WHERE rtrim(cost_center, ' ') <> '05154'
    )
),
invoiced AS (
    SELECT statement_id, created_at, issued_at, rtrim(folio, ' ') AS folio
    FROM allocated
    JOIN invoices USING (invoice_id)
),
posted AS (SELECT * FROM invoiced SEMI JOIN {posting_documents} USING (folio)),
accrued AS (SELECT * FROM posted WHERE date_diff('month', created_at, issued_at) <> 0)
SELECT DISTINCT statement_id,
       CASE WHEN statement_id NOT IN (SELECT statement_id FROM in_window) THEN 'window'
            WHEN statement_id NOT IN (SELECT statement_id FROM taxed) THEN 'vat'
            WHEN statement_id NOT IN (SELECT statement_id FROM listed) THEN 'status'
            WHEN statement_id NOT IN (SELECT statement_id FROM logged) THEN 'history'
            WHEN statement_id NOT IN (SELECT statement_id FROM contracted) THEN 'contract'
            WHEN statement_id NOT IN (SELECT statement_id FROM allocated) THEN 'allocation'
            WHEN statement_id NOT IN (SELECT statement_id FROM invoiced) THEN 'invoice'
            WHEN statement_id NOT IN (SELECT statement_id FROM posted) THEN 'ap_document'
            WHEN statement_id NOT IN (SELECT statement_id FROM accrued) THEN 'invoice_month'
            ELSE 'accrued' END AS outcome
FROM statements
