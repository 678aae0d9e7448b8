WITH booked AS (
    SELECT rtrim(company_id, ' ') AS company_id, rtrim(project_code, ' ') AS project_code, period FROM ledger
)
SELECT company_id, project_code, period, count(*) AS retention_rows,
       sum(retained_amount - returned_amount) AS balance,
       EXISTS (
           SELECT 1 FROM booked WHERE booked.company_id = held.company_id AND booked.project_code = held.project_code
       ) AS project_in_ledger
FROM {open_retentions} held
ANTI JOIN booked USING (company_id, project_code, period)
GROUP BY company_id, project_code, period
