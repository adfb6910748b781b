SELECT
    sku_id,
    date_trunc('month', order_timestamp)::DATE AS order_month,
    count(*) AS short_lines,
    sum(ordered_qty - fulfilled_qty)::BIGINT AS lost_units,
    sum((ordered_qty - fulfilled_qty) * coalesce(unit_price_home, 0)) AS lost_revenue_home,
    count(*) - count(unit_price_home) AS unpriced_lines
FROM clean_sales NATURAL JOIN sales_in_home_currency
WHERE ordered_qty > fulfilled_qty AND (status = 'PARTIAL' OR (status = 'CANCELLED' AND cancel_reason = 'OUT_OF_STOCK'))
GROUP BY ALL
