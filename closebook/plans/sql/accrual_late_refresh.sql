SELECT company_id, project_code, cost_center AS cost_item, created_period, converted_amount,
       count(*) FILTER (recorded_at < TIMESTAMP '2020-02-01' AND invoice_recorded_at < TIMESTAMP '2020-02-01') = 0
           AS is_late
FROM {accrual_combinations}
GROUP BY ALL
