WITH accruals AS (
    SELECT company_id, project_code, cost_item, count(*) AS n, sum(converted_amount) AS total
    FROM {accrual_amounts}
    WHERE created_period = '201912'
    GROUP BY ALL
),
bookings AS (
    SELECT rtrim(company_id, ' ') AS company_id, rtrim(project_code, ' ') AS project_code,
           rtrim(cost_item, ' ') AS cost_item, count(*) AS n, sum(booked_cost) AS total
    FROM ledger
    WHERE posting_period = '201912' AND rtrim(company_id, ' ') IN ('0201', '0202', '0206')
    GROUP BY ALL
)
SELECT company_id, project_code, cost_item,
       CASE WHEN bookings.n IS NULL THEN 'accrual_only' WHEN accruals.n IS NULL THEN 'ledger_only'
            ELSE 'both' END AS side,
       coalesce(accruals.n, 0) AS accrual_rows, coalesce(bookings.n, 0) AS ledger_rows,
       coalesce(accruals.total, 0) AS accrual_total, coalesce(bookings.total, 0) AS booked_total
FROM accruals
FULL JOIN bookings USING (company_id, project_code, cost_item)
