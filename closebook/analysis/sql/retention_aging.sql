SELECT *, (DATE '2020-01-31' - last_date)::INTEGER AS idle_days,
       CASE WHEN idle_days > 365 THEN 'over 365' WHEN idle_days > 180 THEN '181-365'
            WHEN idle_days > 90 THEN '91-180' ELSE '0-90' END AS age_band
FROM (
    SELECT subcontract_id, company_id, project_code,
           (retained_amount - returned_amount)::DECIMAL(38, 10) AS balance,
           count(DISTINCT statement_id) AS statement_count,
           min(created_at)::DATE AS first_date, max(created_at)::DATE AS last_date
    FROM {retention_combinations}
    GROUP BY ALL
)
