SELECT
    product_sk,
    max(sale_date) AS window_end,
    count(*) AS window_days,
    greatest(avg(units), 0) AS daily_qty,
    30 * daily_qty AS forecast_30d_qty
FROM (FROM daily_sales_series QUALIFY row_number() OVER (PARTITION BY product_sk ORDER BY sale_date DESC) <= 28)
GROUP BY product_sk
HAVING window_days >= 2
