SELECT
    table_name,
    exception_reason,
    count(*) AS rows_quarantined,
    (row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, exception_reason))::INTEGER AS reason_rank
FROM (
    SELECT 'clean_sales' AS table_name, is_valid_record, exception_reason FROM clean_sales
    UNION ALL SELECT 'clean_fulfillments', is_valid_record, exception_reason FROM clean_fulfillments
    UNION ALL SELECT 'clean_purchase_orders', is_valid_record, exception_reason FROM clean_purchase_orders
    UNION ALL SELECT 'clean_receipts', is_valid_record, exception_reason FROM clean_receipts
    UNION ALL SELECT 'clean_shipments', is_valid_record, exception_reason FROM clean_shipments
    UNION ALL SELECT 'clean_telemetry', is_valid_record, exception_reason FROM clean_telemetry
    UNION ALL SELECT 'clean_movements', is_valid_record, exception_reason FROM clean_movements
    UNION ALL SELECT 'clean_snapshots', is_valid_record, exception_reason FROM clean_snapshots
    UNION ALL SELECT 'clean_fx_rates', is_valid_record, exception_reason FROM clean_fx_rates
    UNION ALL SELECT 'clean_suppliers', is_valid_record, exception_reason FROM clean_suppliers
    UNION ALL SELECT 'clean_warehouses', is_valid_record, exception_reason FROM clean_warehouses
)
WHERE NOT is_valid_record
GROUP BY table_name, exception_reason
