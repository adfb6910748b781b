SELECT
    'clean_policy' AS table_name,
    (SELECT count(*) FROM raw_policy_scd) AS raw_rows,
    count(*) AS clean_rows,
    0::BIGINT AS quarantined_rows
FROM clean_policy
UNION ALL SELECT 'clean_product', (SELECT count(*) FROM raw_product_scd),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_product
UNION ALL SELECT 'clean_sales', (SELECT count(*) FROM raw_sales),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_sales
UNION ALL SELECT 'clean_fulfillments', (SELECT count(*) FROM raw_fulfillments),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_fulfillments
UNION ALL SELECT 'clean_purchase_orders', (SELECT count(*) FROM raw_purchase_orders),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_purchase_orders
UNION ALL SELECT 'clean_receipts', (SELECT count(*) FROM raw_receipts),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_receipts
UNION ALL SELECT 'clean_shipments', (SELECT count(*) FROM raw_shipments),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_shipments
UNION ALL SELECT 'clean_telemetry', (SELECT count(*) FROM raw_telemetry),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_telemetry
UNION ALL SELECT 'clean_movements', (SELECT count(*) FROM raw_movements),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_movements
UNION ALL SELECT 'clean_snapshots', (SELECT count(*) FROM raw_snapshots),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_snapshots
UNION ALL SELECT 'clean_fx_rates', (SELECT count(*) FROM raw_fx_rates),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_fx_rates
UNION ALL SELECT 'clean_suppliers', (SELECT count(*) FROM raw_site_master WHERE extract_name = 'suppliers'),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_suppliers
UNION ALL SELECT 'clean_warehouses', (SELECT count(*) FROM raw_site_master WHERE extract_name = 'warehouses'),
    count(*), count(*) FILTER (NOT is_valid_record) FROM clean_warehouses
