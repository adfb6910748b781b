SELECT
    sku_id,
    cents / 100 AS revenue_home,
    cents / sum(cents) OVER () AS revenue_share,
    (sum(cents) OVER () - sum(cents) OVER (ORDER BY cents)) / sum(cents) OVER () AS share_above,
    if(share_above < 0.8, 'A', if(share_above < 0.95, 'B', 'C')) AS abc_class
FROM (
    SELECT sku_id, sum(floor(fulfilled_qty * unit_price_home * 100 + 0.5)::BIGINT) AS cents
    FROM sales_in_home_currency NATURAL JOIN clean_sales
    GROUP BY ALL
)
WHERE cents > 0
