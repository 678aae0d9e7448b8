SELECT * REPLACE (rtrim(project_code, ' ') AS project_code, rtrim(company_id, ' ') AS company_id)
FROM projects
WHERE rtrim(company_id, ' ') IN ('0201', '0202', '0206')
