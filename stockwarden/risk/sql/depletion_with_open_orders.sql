SELECT
    sku_id,
    forecast_date,
    starting_stock,
    daily_burn_qty,
    coalesce(due, 0)::BIGINT AS daily_inbound_qty,
    (starting_stock + sum(daily_inbound_qty - daily_burn_qty) OVER (PARTITION BY sku_id ORDER BY forecast_date))::BIGINT
        AS projected_inventory_left
FROM (SELECT sku_id, forecast_date, daily_burn_qty FROM sku_depletion_curve WHERE scope = 'SKU')
NATURAL JOIN (
    SELECT sku_id, sum(stock)::BIGINT AS starting_stock FROM product_stock NATURAL JOIN dim_product GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT sku_id, expected_day AS forecast_date, sum(open_qty) AS due FROM open_purchase_orders GROUP BY ALL
)
