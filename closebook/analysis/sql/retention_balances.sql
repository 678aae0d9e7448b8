SELECT company_id, project_code, count(DISTINCT subcontract_id) AS subcontract_count,
       sum(retained_amount) AS retained_total, sum(returned_amount) AS returned_total,
       retained_total - returned_total AS balance
FROM (
    SELECT DISTINCT subcontract_id, company_id, project_code, retained_amount, returned_amount
    FROM {retention_combinations}
)
GROUP BY company_id, project_code
