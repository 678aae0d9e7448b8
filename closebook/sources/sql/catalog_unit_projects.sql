SELECT DISTINCT org_id, rtrim(projects.project_code, ' ') AS project_code, project_name,
       rtrim(company_id, ' ') AS company_id, project_status
FROM org_units
JOIN projects ON rtrim(projects.project_code, ' ') = rtrim(org_units.project_code, ' ')
