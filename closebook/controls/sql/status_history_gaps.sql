SELECT DISTINCT st.statement_id, st.status_id, latest.status_id AS last_status_id,
       latest.changed_at AS last_changed_at
FROM (SELECT * FROM statements ANTI JOIN status_history USING (statement_id, status_id)) st
LEFT JOIN (
    SELECT *
    FROM {status_changes}
    QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY changed_at DESC, status_id DESC) = 1
) latest USING (statement_id)
WHERE st.status_id IS NOT NULL
