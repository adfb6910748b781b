SELECT
    'replenishment_risk' AS report,
    row_number() OVER (ORDER BY days_until_stockout NULLS FIRST, product_sk NULLS FIRST) AS line_number,
    product_sk,
    sku_id,
    risk_status,
    days_until_stockout,
    projected_stockout_date AS report_date,
    starting_stock AS stock_qty
FROM buyer_action_list
UNION ALL
SELECT
    'fact_daily_depletion',
    row_number() OVER (ORDER BY day.product_sk NULLS FIRST, forecast_date),
    day.product_sk,
    sku_id,
    risk_status,
    days_until_stockout,
    forecast_date,
    projected_inventory_left
FROM fact_daily_depletion AS day
JOIN buyer_action_list AS product ON day.product_sk IS NOT DISTINCT FROM product.product_sk
