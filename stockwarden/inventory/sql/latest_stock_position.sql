SELECT
    warehouse_id,
    sku_id,
    snapshot_date::DATE AS snapshot_day,
    on_hand_qty,
    greatest(on_hand_qty - reserved_qty - damaged_qty, 0) AS available_qty,
    max(snapshot_day) OVER () - snapshot_day AS days_stale
FROM clean_snapshots
WHERE is_valid_record
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY warehouse_id, sku_id)
