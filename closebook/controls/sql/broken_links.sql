WITH links(child_table, child_column, children, parents) AS (
    VALUES
    ('statements', 'subcontract_id',
     (SELECT list(subcontract_id::VARCHAR) FROM statements), (SELECT list(subcontract_id::VARCHAR) FROM subcontracts)),
    ('statements', 'status_id',
     (SELECT list(status_id::VARCHAR) FROM statements), (SELECT list(status_id::VARCHAR) FROM statuses)),
    ('statements', 'invoice_id',
     (SELECT list(invoice_id::VARCHAR) FROM statements), (SELECT list(invoice_id::VARCHAR) FROM invoices)),
    ('statement_lines', 'statement_id',
     (SELECT list(statement_id::VARCHAR) FROM statement_lines), (SELECT list(statement_id::VARCHAR) FROM statements)),
    ('status_history', 'statement_id',
     (SELECT list(statement_id::VARCHAR) FROM status_history), (SELECT list(statement_id::VARCHAR) FROM statements)),
    ('line_allocations', 'line_id',
     (SELECT list(statement_id || '/' || line_id) FROM line_allocations),
     (SELECT list(statement_id || '/' || line_id) FROM statement_lines)),
    ('subcontracts', 'origin_id',
     (SELECT list(origin_id::VARCHAR) FROM subcontracts), (SELECT list(origin_id::VARCHAR) FROM contract_origins)),
    ('subcontracts', 'status_id',
     (SELECT list(status_id::VARCHAR) FROM subcontracts), (SELECT list(status_id::VARCHAR) FROM statuses)),
    ('subcontracts', 'org_id',
     (SELECT list(org_id::VARCHAR) FROM subcontracts), (SELECT list(org_id::VARCHAR) FROM org_units)),
    ('subcontracts', 'buyer_tax_id',
     (SELECT list(rtrim(buyer_tax_id, ' ')) FROM subcontracts), (SELECT list(rtrim(tax_id, ' ')) FROM org_units)),
    ('org_units', 'project_code',
     (SELECT list(rtrim(project_code, ' ')) FROM org_units), (SELECT list(rtrim(project_code, ' ')) FROM projects)),
    ('ledger', 'project_code',
     (SELECT list(rtrim(project_code, ' ')) FROM ledger), (SELECT list(rtrim(project_code, ' ')) FROM projects))
),
orphans AS (
    SELECT *
    FROM (SELECT child_table, child_column, unnest(children) AS target FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(parents) AS target FROM links)
        USING (child_table, child_column, target)
),
sizes AS (
    SELECT child_table, child_column, coalesce(len(children), 0) AS child_rows,
           child_rows - coalesce(list_count(children), 0) AS null_rows
    FROM links
)
SELECT child_table, child_column, child_rows, null_rows, count(target) AS orphan_rows,
       count(DISTINCT target) AS orphan_keys
FROM sizes
LEFT JOIN orphans USING (child_table, child_column)
GROUP BY ALL
