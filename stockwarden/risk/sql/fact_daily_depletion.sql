SELECT
    product_sk,
    forecast_date,
    stock AS starting_stock,
    coalesce(predicted_sales_qty, 0) AS daily_burn_qty,
    if(product_sk IS NOT NULL AND step = 7 AND stock < 50, 500, 0)::BIGINT AS daily_inbound_qty,
    (stock + sum(daily_inbound_qty - daily_burn_qty) OVER (PARTITION BY product_sk ORDER BY step))::BIGINT
        AS projected_inventory_left
FROM (SELECT *, unnest(range(1, 31)) AS step FROM product_stock)
NATURAL JOIN forecast_calendar
NATURAL LEFT JOIN sales_forecast
WHERE EXISTS (FROM sales_forecast)
