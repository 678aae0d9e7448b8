WITH billing AS (
    SELECT DISTINCT subcontract_id, statement_id, amount
    FROM statements
    WHERE status_id IN (SELECT status_id FROM {retention_statuses})
)
SELECT subcontract_id, retained_net, count(DISTINCT statement_id) AS statement_count,
       coalesce(sum(amount), 0) AS billed,
       CASE WHEN billed > 0 THEN retained_net::DOUBLE / billed::DOUBLE END AS retained_share
FROM (SELECT DISTINCT subcontract_id, retained_net FROM subcontracts)
LEFT JOIN billing USING (subcontract_id)
GROUP BY subcontract_id, retained_net
