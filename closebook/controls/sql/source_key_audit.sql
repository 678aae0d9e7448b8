WITH keyed(table_name, parts, whole_row) AS (
    SELECT 'statements', [statement_id::VARCHAR], to_json(t) FROM statements t
    UNION ALL SELECT 'statement_lines', [statement_id::VARCHAR, line_id::VARCHAR], to_json(t) FROM statement_lines t
    UNION ALL SELECT 'invoices', [invoice_id::VARCHAR], to_json(t) FROM invoices t
    UNION ALL SELECT 'subcontracts', [subcontract_id::VARCHAR], to_json(t) FROM subcontracts t
    UNION ALL SELECT 'contract_origins', [origin_id::VARCHAR], to_json(t) FROM contract_origins t
    UNION ALL SELECT 'org_units', [org_id::VARCHAR], to_json(t) FROM org_units t
    UNION ALL SELECT 'statuses', [status_id::VARCHAR], to_json(t) FROM statuses t
    UNION ALL SELECT 'projects', [rtrim(project_code, ' ')], to_json(t) FROM projects t
    UNION ALL
    SELECT 'ledger', [rtrim(company_id, ' '), rtrim(project_code, ' '), rtrim(cost_item, ' '), posting_period],
           to_json(t)
    FROM ledger t
),
per_key AS (
    SELECT table_name, list_count(parts) = len(parts) AS is_whole, count(*) AS n,
           count(DISTINCT whole_row::VARCHAR) AS variants
    FROM keyed
    GROUP BY table_name, parts
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_whole) AS key_count,
       count(*) FILTER (is_whole AND variants > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (is_whole), 0) AS max_key_rows
FROM unnest([
    'statements', 'statement_lines', 'invoices', 'subcontracts', 'contract_origins', 'org_units', 'statuses',
    'projects', 'ledger'
]) audited(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
