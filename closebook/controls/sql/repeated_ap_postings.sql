WITH postings AS (
    SELECT *, min(posting_period) OVER (PARTITION BY folio) AS first_period
    FROM (SELECT DISTINCT * FROM {posting_documents})
    WHERE folio IS NOT NULL AND regexp_full_match(posting_period, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT folio, count(DISTINCT posting_period) AS month_count, first_period, max(posting_period) AS last_period,
       coalesce(sum(doc_amount) FILTER (posting_period = first_period), 0) AS posted_first,
       coalesce(sum(doc_amount) FILTER (posting_period > first_period), 0) AS posted_later
FROM postings
GROUP BY folio, first_period
HAVING month_count > 1
