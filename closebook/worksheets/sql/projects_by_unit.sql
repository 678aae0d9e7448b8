SELECT *
FROM (
    SELECT rtrim(project_code, ' ') AS project_code, org_id
    FROM org_units
    WHERE org_id IN (SELECT org_id FROM subcontracts)
)
JOIN (
    SELECT DISTINCT rtrim(project_code, ' ') AS project_code, project_name, project_status FROM projects
) USING (project_code)
