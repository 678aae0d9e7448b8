SELECT project.project_code, org_id, project_name, company_id
FROM org_units, (
    SELECT DISTINCT rtrim(project_code, ' ') AS project_code, project_name, rtrim(company_id, ' ') AS company_id
    FROM projects
) project
WHERE project.project_code = rtrim(org_units.project_code, ' ')
