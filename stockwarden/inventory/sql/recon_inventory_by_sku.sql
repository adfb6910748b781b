WITH pairs AS (
    SELECT warehouse_id, sku_id, snapshot_day, on_hand_qty, coalesce(snapshot_day, DATE '9999-12-31') AS posting_day
    FROM latest_stock_position
    NATURAL FULL JOIN (SELECT DISTINCT warehouse_id, sku_id FROM stock_ledger_daily)
)
SELECT
    warehouse_id,
    sku_id,
    snapshot_day,
    on_hand_qty AS wms_reported_qty,
    coalesce(closing_qty, 0) AS ledger_qty,
    on_hand_qty - ledger_qty AS discrepancy_qty,
    CASE sign(discrepancy_qty)
        WHEN 1 THEN 'FALSE_STOCK' WHEN -1 THEN 'MISSING_STOCK' WHEN 0 THEN 'ACCURATE' ELSE 'NOT_COUNTED'
    END AS discrepancy_status
FROM pairs ASOF LEFT JOIN stock_ledger_daily USING (warehouse_id, sku_id, posting_day)
