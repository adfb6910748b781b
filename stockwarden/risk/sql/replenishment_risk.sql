WITH used_up AS (
    SELECT product_sk, forecast_date, step
    FROM sales_forecast NATURAL JOIN forecast_calendar NATURAL JOIN product_stock
    QUALIFY sum(predicted_sales_qty) OVER (PARTITION BY product_sk ORDER BY step) >= stock
)
SELECT
    product_sk,
    greatest(stock, 0) AS starting_stock,
    min(forecast_date) AS projected_stockout_date,
    min(step) AS days_until_stockout,
    CASE
        WHEN stock <= 0 THEN 'OUT_OF_STOCK'
        WHEN min(step) IS NULL THEN 'HEALTHY'
        ELSE if(min(step) <= 14, 'CRITICAL_REORDER', 'WARNING_LOW_STOCK')
    END AS risk_status
FROM product_stock NATURAL LEFT JOIN used_up
GROUP BY product_sk, stock
