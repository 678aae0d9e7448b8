WITH closing AS (SELECT * FROM {eligible_allocations} WHERE created_period = '201912')
SELECT 'cost_center' AS group_level, company_id, project_code, cost_center,
       count(DISTINCT statement_id) AS statement_count, coalesce(sum(converted_amount), 0) AS accrued
FROM (SELECT DISTINCT company_id, project_code, cost_center, statement_id, converted_amount FROM closing)
GROUP BY company_id, project_code, cost_center
UNION ALL
SELECT 'project', company_id, project_code, NULL, count(DISTINCT statement_id), coalesce(sum(converted_amount), 0)
FROM (SELECT DISTINCT company_id, project_code, statement_id, converted_amount FROM closing)
GROUP BY company_id, project_code
UNION ALL
SELECT 'company', company_id, NULL, NULL, count(DISTINCT statement_id), coalesce(sum(converted_amount), 0)
FROM (SELECT DISTINCT company_id, statement_id, converted_amount FROM closing)
GROUP BY company_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(DISTINCT statement_id), coalesce(sum(converted_amount), 0)
FROM (SELECT DISTINCT statement_id, converted_amount FROM closing)
