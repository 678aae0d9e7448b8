WITH faults(statement_id, reason) AS (
    SELECT statement_id, 'no_created_at' FROM statements WHERE created_at IS NULL
    UNION ALL SELECT statement_id, 'no_amount' FROM statements WHERE amount IS NULL
    UNION ALL SELECT statement_id, 'bad_rate' FROM statements WHERE (fx_rate > 0) IS NOT TRUE
    UNION ALL SELECT statement_id, 'bad_vat' FROM statements WHERE (with_vat IN (0, 1)) IS NOT TRUE
    UNION ALL SELECT statement_id, 'approved_before_created' FROM statements WHERE approved_at < created_at
    UNION ALL SELECT statement_id, 'unknown_status' FROM statements ANTI JOIN statuses USING (status_id)
    UNION ALL SELECT statement_id, 'unknown_subcontract' FROM statements ANTI JOIN subcontracts USING (subcontract_id)
    UNION ALL
    SELECT statement_id, 'conflicting_rows'
    FROM statements
    WHERE statement_id IN (
        SELECT statement_id FROM (SELECT DISTINCT * FROM statements) GROUP BY ALL HAVING count(*) > 1
    )
)
SELECT statement_id, reason, count(*) AS bad_rows FROM faults GROUP BY ALL
