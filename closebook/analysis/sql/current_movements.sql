SELECT *
FROM retention_movements
QUALIFY row_number() OVER (
    PARTITION BY movement_id
    ORDER BY recorded_at DESC, subcontract_id DESC, moved_at DESC, withheld DESC, returned DESC
) = 1
