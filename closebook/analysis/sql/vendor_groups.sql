WITH RECURSIVE contracted AS (
    SELECT origin_id, rtrim(vendor_tax_id, ' ') AS id FROM subcontracts WHERE rtrim(vendor_tax_id, ' ') <> ''
),
named AS (
    SELECT DISTINCT id, nullif(lower(trim(regexp_replace(vendor_name, ' +', ' ', 'g'), ' ')), '') AS name
    FROM contracted
    JOIN contract_origins USING (origin_id)
),
reachable(id, other) AS (
    SELECT id, id FROM contracted
    UNION
    SELECT reachable.id, bearer.id
    FROM reachable
    JOIN named ON named.id = reachable.other
    JOIN named bearer ON bearer.name = named.name
)
SELECT id AS vendor_tax_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
