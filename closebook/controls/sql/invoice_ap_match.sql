WITH invoiced AS (
    SELECT rtrim(folio, ' ') AS folio, count(DISTINCT invoice_id) AS n FROM invoices GROUP BY ALL
),
posted AS (
    SELECT folio, count(*) AS n, sum(doc_amount) AS total
    FROM (SELECT DISTINCT * FROM {posting_documents})
    GROUP BY ALL
)
SELECT folio,
       CASE WHEN posted.n IS NULL THEN 'invoice_only' WHEN invoiced.n IS NULL THEN 'ap_only' ELSE 'both' END AS side,
       coalesce(invoiced.n, 0) AS invoice_count, coalesce(posted.n, 0) AS document_count,
       coalesce(total, 0) AS posted_total
FROM invoiced
FULL JOIN posted USING (folio)
WHERE folio IS NOT NULL
