WITH nets AS (
    SELECT *, coalesce(withheld, 0) - coalesce(returned, 0) AS net
    FROM {current_movements}
    WHERE moved_at::DATE <= DATE '2020-01-31' AND subcontract_id IS NOT NULL AND net <> 0
),
spans AS (
    SELECT subcontract_id, movement_id, moved_at::DATE AS day, net > 0 AS withholds,
           sum(abs(net)) OVER (PARTITION BY subcontract_id, net > 0 ORDER BY moved_at, movement_id) AS high,
           high - abs(net) AS low
    FROM nets
    UNION ALL
    SELECT subcontract_id, NULL, NULL, kind, 1e30::DECIMAL(38, 4), coalesce(sum(abs(net)) FILTER ((net > 0) = kind), 0)
    FROM nets, (VALUES (true), (false)) kinds(kind)
    GROUP BY subcontract_id, kind
)
SELECT subcontract_id, held.movement_id AS withholding_id, freed.movement_id AS release_id,
       least(held.high, freed.high) - greatest(held.low, freed.low) AS amount,
       (coalesce(freed.day, DATE '2020-01-31') - held.day)::INTEGER AS days_held
FROM spans held
JOIN spans freed USING (subcontract_id)
WHERE held.withholds AND NOT freed.withholds AND amount > 0 AND coalesce(withholding_id, release_id) IS NOT NULL
