SELECT
    scope,
    sku_id,
    forecast_date,
    sum(daily_burn_qty)::BIGINT AS daily_burn_qty,
    sum(daily_inbound_qty)::BIGINT AS daily_inbound_qty,
    sum(projected_inventory_left)::BIGINT AS projected_inventory_left
FROM (
    SELECT 'SKU' AS scope, sku_id, day.* FROM fact_daily_depletion AS day JOIN dim_product USING (product_sk)
    UNION ALL
    SELECT 'ALL', NULL, * FROM fact_daily_depletion
)
GROUP BY ALL
