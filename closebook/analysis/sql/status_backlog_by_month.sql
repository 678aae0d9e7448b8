SELECT period, status_id, count(*) AS statement_count,
       count(*) FILTER (changed_at < month_start) AS carried_over
FROM (
    SELECT *
    FROM {window_periods}
    JOIN {status_changes} ON changed_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY period, statement_id ORDER BY changed_at DESC, status_id DESC) = 1
)
GROUP BY ALL
