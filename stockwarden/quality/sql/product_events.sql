SELECT 'fact_sales' AS table_name, sku_id, order_timestamp AS happened_at FROM clean_sales WHERE is_valid_record
UNION ALL SELECT 'fact_purchase_orders', sku_id, po_date FROM clean_purchase_orders WHERE is_valid_record
UNION ALL SELECT 'fact_movements', sku_id, movement_timestamp FROM clean_movements WHERE is_valid_record
UNION ALL SELECT 'fact_receipts', sku_id, actual_receipt_date FROM clean_receipts WHERE is_valid_record
UNION ALL SELECT 'fact_snapshots', sku_id, snapshot_date FROM clean_snapshots WHERE is_valid_record
