SELECT 'fact_sales' AS table_name, count(*) AS fact_rows, count(product_sk) AS matched_rows FROM fact_sales
UNION ALL SELECT 'fact_purchase_orders', count(*), count(product_sk) FROM fact_purchase_orders
UNION ALL SELECT 'fact_movements', count(*), count(product_sk) FROM fact_movements
UNION ALL SELECT 'fact_receipts', count(*), count(product_sk) FROM fact_receipts
UNION ALL SELECT 'fact_snapshots', count(*), count(product_sk) FROM fact_snapshots
