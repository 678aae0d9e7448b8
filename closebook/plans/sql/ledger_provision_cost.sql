WITH costs(company_id, project_code, cost_item, amount) AS (
    SELECT rtrim(company_id, ' '), rtrim(project_code, ' '), rtrim(cost_item, ' '), booked_cost
    FROM ledger
    WHERE posting_period = '201912'
    UNION ALL
    SELECT company_id, project_code, cost_center, center_share FROM {provided_shares}
)
SELECT stored.* REPLACE (if(posting_period = '201912', round(cost)::DECIMAL(25, 0), NULL) AS provision_cost)
FROM {ledger_add_measures} stored
LEFT JOIN (SELECT company_id, project_code, cost_item, sum(amount) AS cost FROM costs GROUP BY ALL) item
    ON item.company_id = rtrim(stored.company_id, ' ')
   AND item.project_code = rtrim(stored.project_code, ' ')
   AND item.cost_item = rtrim(stored.cost_item, ' ')
