WITH stored AS (SELECT DISTINCT subcontract_id, retained_net, returned_net FROM subcontracts),
moved AS (
    SELECT subcontract_id, count(*) AS movements, sum(withheld) AS withheld, sum(returned) AS returned
    FROM {current_movements}
    GROUP BY ALL
)
SELECT subcontract_id, retained_net, returned_net,
       CASE WHEN stored.subcontract_id IS NULL THEN 'movements_only'
            WHEN movements IS NULL THEN 'subcontract_only' ELSE 'both' END AS side,
       coalesce(movements, 0) AS movement_count,
       coalesce(withheld, 0) AS withheld_total, coalesce(returned, 0) AS returned_total,
       coalesce(retained_net, 0) - withheld_total AS withheld_difference,
       coalesce(returned_net, 0) - returned_total AS returned_difference
FROM stored
FULL JOIN moved USING (subcontract_id)
WHERE withheld_difference <> 0 OR returned_difference <> 0
