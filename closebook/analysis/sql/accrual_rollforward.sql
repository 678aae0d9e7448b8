WITH items AS (
    SELECT DISTINCT statement_id, company_id, project_code, created_period, invoice_period, converted_amount
    FROM {eligible_allocations}
    WHERE converted_amount IS NOT NULL AND invoice_period > created_period
),
movements AS (
    SELECT company_id, project_code, period,
           coalesce(sum(converted_amount) FILTER (created_period = period), 0) AS added,
           coalesce(sum(converted_amount) FILTER (invoice_period = period), 0) AS released
    FROM items, {window_periods}
    GROUP BY ALL
)
SELECT company_id, project_code, period,
       sum(added - released) OVER months - (added - released) AS opening,
       added, released,
       sum(added - released) OVER months AS closing
FROM movements
WINDOW months AS (PARTITION BY company_id, project_code ORDER BY period)
