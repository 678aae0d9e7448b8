WITH unsettled AS (
    SELECT *, (coalesce(retained_net, 0) - coalesce(returned_net, 0))::DECIMAL(38, 4) AS net_balance
    FROM subcontracts
    WHERE net_balance <> 0
)
SELECT subcontract_id, 'over_returned' AS finding, net_balance FROM unsettled WHERE net_balance < 0
UNION
SELECT subcontract_id, 'closed_with_balance', net_balance
FROM unsettled
JOIN statuses USING (status_id)
WHERE net_balance > 0 AND lower(rtrim(status_label, ' ')) = 'subcontrato cerrado'
UNION
SELECT subcontract_id, 'hidden_by_null', net_balance
FROM unsettled
WHERE retained_net IS NULL OR returned_net IS NULL
UNION
SELECT subcontract_id, 'hidden_by_rate', net_balance FROM unsettled WHERE fx_rate IS NULL OR fx_rate = 0
