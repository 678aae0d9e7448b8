WITH billing AS (
    SELECT folio, count(DISTINCT statement_id) AS statement_count, coalesce(sum(product), 0) AS billed
    FROM (
        SELECT DISTINCT rtrim(folio, ' ') AS folio, statement_id, amount * fx_rate AS product
        FROM statements
        JOIN invoices USING (invoice_id)
    )
    GROUP BY folio
),
postings AS (
    SELECT folio, coalesce(sum(doc_amount), 0)::DECIMAL(38, 10) AS posted
    FROM (SELECT DISTINCT * FROM {posting_documents})
    GROUP BY folio
)
SELECT folio, statement_count, billed, posted, posted - billed AS difference
FROM billing
JOIN postings USING (folio)
WHERE difference NOT BETWEEN -1 AND 1
