SELECT product_sk, warehouse_id, snapshot_date, on_hand_qty, reserved_qty, damaged_qty
FROM clean_snapshots
LEFT JOIN product_periods ON sku = sku_id AND since <= snapshot_date AND snapshot_date < until
WHERE is_valid_record
