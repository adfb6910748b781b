SELECT
    transfer_id,
    sku_id,
    sum(if(outgoing, -quantity, 0))::BIGINT AS sent_qty,
    sum(if(outgoing, 0, quantity))::BIGINT AS arrived_qty,
    CASE
        WHEN bool_and(outgoing) THEN 'MISSING_IN'
        WHEN NOT bool_or(outgoing) THEN 'MISSING_OUT'
        WHEN sent_qty <> arrived_qty THEN 'QUANTITY_MISMATCH'
    END AS problem
FROM (
    SELECT DISTINCT
        upper(transfer_id) AS transfer_id, sku_id, movement_id, movement_type = 'TRANSFER_OUT' AS outgoing, quantity
    FROM clean_movements
    WHERE is_valid_record AND movement_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND transfer_id IS NOT NULL
)
GROUP BY transfer_id, sku_id
HAVING problem IS NOT NULL
