WITH versions AS (
    SELECT sku_id, effective_from AS order_timestamp, category FROM dim_product WHERE effective_from IS NOT NULL
), newest AS (
    SELECT sku_id, last(category ORDER BY order_timestamp) AS category_now FROM versions GROUP BY ALL
)
SELECT
    date_trunc('month', line.order_timestamp)::DATE AS order_month,
    category AS category_then,
    category_now,
    count(*) AS order_lines,
    sum(ordered_qty)::BIGINT AS ordered_qty,
    sum(fulfilled_qty)::BIGINT AS fulfilled_qty
FROM (FROM clean_sales WHERE is_valid_record) AS line
ASOF LEFT JOIN versions USING (sku_id, order_timestamp)
LEFT JOIN newest USING (sku_id)
GROUP BY ALL
