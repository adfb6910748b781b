SELECT warehouse_id, warehouse_name, region, timezone, capacity_units, active_flag
FROM clean_warehouses
WHERE is_valid_record
