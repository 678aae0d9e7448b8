WITH RECURSIVE subtree(org_id, member) AS (
    SELECT org_id, org_id FROM org_units
    UNION
    SELECT subtree.org_id, child.org_id FROM subtree JOIN org_units child ON child.parent_org_id = member
),
items AS (
    SELECT DISTINCT subcontract_id, org_id AS member, (retained_net - returned_net) * fx_rate AS balance
    FROM subcontracts
    WHERE balance <> 0
)
SELECT org_id, count(DISTINCT member) AS node_count, count(balance) AS item_count,
       coalesce(sum(balance), 0) AS balance_total
FROM subtree
LEFT JOIN items USING (member)
GROUP BY org_id
