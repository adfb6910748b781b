SELECT
    warehouse_id,
    sku_id,
    snapshot_date::DATE AS snapshot_day,
    on_hand_qty,
    coalesce(closing_qty, 0) AS ledger_qty,
    on_hand_qty - ledger_qty AS discrepancy_qty,
    discrepancy_qty - lag(discrepancy_qty, 1, 0) OVER (PARTITION BY warehouse_id, sku_id ORDER BY snapshot_date)
        AS drift_qty
FROM (SELECT *, snapshot_date::DATE AS posting_day FROM clean_snapshots WHERE is_valid_record)
ASOF LEFT JOIN stock_ledger_daily USING (warehouse_id, sku_id, posting_day)
QUALIFY drift_qty <> 0
