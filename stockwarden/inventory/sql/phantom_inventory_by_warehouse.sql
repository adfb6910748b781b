SELECT
    warehouse_id,
    category,
    region,
    count(*) AS pairs,
    count(*) FILTER (discrepancy_status = 'FALSE_STOCK') AS false_stock_pairs,
    count(*) FILTER (discrepancy_status = 'MISSING_STOCK') AS missing_stock_pairs,
    sum(if(discrepancy_qty > 0, discrepancy_qty, 0))::BIGINT AS false_stock_qty,
    sum(if(discrepancy_qty < 0, -discrepancy_qty, 0))::BIGINT AS missing_stock_qty
FROM recon_inventory
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN (SELECT warehouse_id, min(region) AS region FROM dim_warehouse GROUP BY ALL) USING (warehouse_id)
GROUP BY ALL
