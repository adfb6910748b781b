SELECT 'dim_supplier' AS table_name, count(*) AS row_count, NULL::BIGINT AS products, NULL::BIGINT AS control_total
FROM dim_supplier
UNION ALL SELECT 'dim_warehouse', count(*), NULL, NULL FROM dim_warehouse
UNION ALL SELECT 'fact_shipments', count(*), NULL, NULL FROM fact_shipments
UNION ALL SELECT 'fact_telemetry', count(*), NULL, NULL FROM fact_telemetry
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_sk), NULL FROM dim_product
UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT product_sk), coalesce(sum(fulfilled_qty), 0)::BIGINT
    FROM fact_sales
UNION ALL SELECT 'fact_purchase_orders', count(*), count(DISTINCT product_sk), coalesce(sum(ordered_qty), 0)::BIGINT
    FROM fact_purchase_orders
UNION ALL SELECT 'fact_movements', count(*), count(DISTINCT product_sk), coalesce(sum(quantity), 0)::BIGINT
    FROM fact_movements
UNION ALL SELECT 'fact_receipts', count(*), count(DISTINCT product_sk), coalesce(sum(received_qty), 0)::BIGINT
    FROM fact_receipts
UNION ALL SELECT 'fact_snapshots', count(*), count(DISTINCT product_sk), coalesce(sum(on_hand_qty), 0)::BIGINT
    FROM fact_snapshots
UNION ALL SELECT 'recon_inventory', count(*), count(DISTINCT product_sk), coalesce(sum(discrepancy_qty), 0)::BIGINT
    FROM recon_inventory
UNION ALL SELECT 'recon_lead_times', count(*), count(DISTINCT product_sk), coalesce(sum(shortage_qty), 0)::BIGINT
    FROM recon_lead_times
