WITH companies AS (
    SELECT company_id, repeat('0', 4 - length(rtrim(company_id, ' '))) || rtrim(company_id, ' ') AS company
    FROM (SELECT company_id FROM ledger UNION SELECT company_id FROM projects UNION SELECT company_id FROM ap_documents)
    WHERE rtrim(company_id, ' ') <> ''
),
owners AS (
    SELECT rtrim(project_code, ' ') AS project, if(count(DISTINCT company) = 1, min(company), NULL) AS owner
    FROM projects
    LEFT JOIN companies USING (company_id)
    GROUP BY ALL
),
consolidated AS (
    SELECT coalesce(company, owner) AS company_id, rtrim(project_code, ' ') AS project_code,
           rtrim(cost_item, ' ') AS cost_item,
           regexp_replace(posting_period, '^([0-9]{4})-([0-9]{2})$', '\1\2') AS posting_period,
           regexp_replace(period, '^([0-9]{4})-([0-9]{2})$', '\1\2') AS period,
           coalesce(sum(booked_cost), 0) AS booked_cost, 0 AS unbooked_payables, count(*) AS source_rows,
           if(project IS NULL, 'unknown_project', 'ledger') AS origin
    FROM ledger
    LEFT JOIN companies USING (company_id)
    LEFT JOIN owners ON project = rtrim(project_code, ' ')
    GROUP BY ALL
),
movements(company_id, posting_period, amount) AS (
    SELECT company, regexp_replace(posting_period, '^([0-9]{4})-([0-9]{2})$', '\1\2'), doc_amount
    FROM (SELECT DISTINCT * FROM {posting_documents})
    LEFT JOIN companies USING (company_id)
    UNION ALL
    SELECT company_id, posting_period, -booked_cost FROM consolidated
)
SELECT * FROM consolidated
UNION ALL
SELECT company_id, NULL, NULL, posting_period, posting_period, 0, sum(amount), 0, 'payables'
FROM movements
GROUP BY company_id, posting_period
HAVING sum(amount) <> 0
