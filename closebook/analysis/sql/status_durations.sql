WITH steps AS (
    SELECT status_id AS from_status_id, lead(status_id) OVER in_time AS to_status_id,
           (epoch_us(lead(changed_at) OVER in_time) - epoch_us(changed_at)) // 1000000 AS seconds
    FROM {status_changes}
    WINDOW in_time AS (PARTITION BY statement_id ORDER BY changed_at, status_id)
)
SELECT from_status_id, to_status_id, count(*) AS moves,
       list(seconds ORDER BY seconds)[(moves + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * moves + 9) // 10] AS p90_seconds,
       max(seconds) AS max_seconds
FROM steps
WHERE to_status_id IS NOT NULL
GROUP BY from_status_id, to_status_id
