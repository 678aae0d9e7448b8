WITH lags AS (
    SELECT strftime(created_at, '%Y%m') AS created_period,
           date_diff('month', created_at, issued_at)::INTEGER AS lag_months
    FROM {invoiced_statements}
)
SELECT DISTINCT created_period, lag_months,
       count(*) OVER (PARTITION BY created_period, lag_months) AS statement_count,
       cume_dist() OVER (PARTITION BY created_period ORDER BY lag_months) AS cumulative_share
FROM lags
