-- Every combination of rows that passes all accrual rules.
SELECT candidate.*, status.status_label
FROM {accrual_candidates} candidate
JOIN {accrual_statuses} status ON status.status_id = candidate.status_id
SEMI JOIN status_history logged
    ON logged.statement_id = candidate.statement_id AND logged.status_id = candidate.status_id
