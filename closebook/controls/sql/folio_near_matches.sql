WITH folios AS (SELECT rtrim(folio, ' ') AS folio FROM invoices),
documents AS (SELECT folio AS ap_reference FROM {posting_documents})
SELECT folio, ap_reference,
       count(*) OVER (PARTITION BY folio) = 1 AND count(*) OVER (PARTITION BY ap_reference) = 1 AS is_unique
FROM (SELECT * FROM folios EXCEPT SELECT * FROM documents)
JOIN (SELECT * FROM documents EXCEPT SELECT * FROM folios)
    ON regexp_replace('-' || replace(folio, ' ', ''), '-0+', '-', 'g')
     = regexp_replace('-' || replace(ap_reference, ' ', ''), '-0+', '-', 'g')
