WITH bookings AS (
    SELECT rtrim(company_id, ' ') AS company_id, rtrim(project_code, ' ') AS project_code,
           posting_period AS period, sum(booked_cost) AS booked
    FROM ledger
    WHERE rtrim(company_id, ' ') IN ('0201', '0202', '0206')
      AND project_code IS NOT NULL
      AND posting_period IN (SELECT period FROM {window_periods})
    GROUP BY ALL
),
accruals AS (
    SELECT company_id, project_code, created_period AS period, sum(converted_amount) AS accrued
    FROM (
        SELECT DISTINCT statement_id, company_id, project_code, created_period, converted_amount
        FROM {eligible_allocations}
    )
    GROUP BY ALL
),
months AS (
    SELECT company_id, project_code, period, coalesce(booked, 0) AS booked, coalesce(accrued, 0) AS accrued
    FROM bookings
    FULL JOIN accruals USING (company_id, project_code, period)
)
SELECT company_id, project_code, this.period, this.booked,
       sum(this.booked) OVER (PARTITION BY company_id, project_code ORDER BY this.period) AS booked_to_date,
       this.accrued, this.accrued - coalesce(month_before.accrued, 0) AS accrued_change
FROM months this
LEFT JOIN (
    SELECT * REPLACE (strftime(strptime(period, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS period) FROM months
) month_before USING (company_id, project_code, period)
