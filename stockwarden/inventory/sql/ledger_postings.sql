SELECT DISTINCT
    movement_id,
    movement_timestamp,
    sku_id,
    CASE
        WHEN movement_type IN ('SALE', 'TRANSFER_OUT', 'DAMAGE') THEN from_warehouse_id
        WHEN movement_type IN ('OPENING_BALANCE', 'RECEIPT', 'TRANSFER_IN', 'RETURN', 'CYCLE_COUNT')
            THEN to_warehouse_id
    END AS warehouse_id,
    quantity
FROM clean_movements
WHERE is_valid_record AND warehouse_id <> '' AND sku_id <> ''
