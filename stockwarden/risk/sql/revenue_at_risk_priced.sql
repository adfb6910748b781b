SELECT
    product_sk,
    sku_id,
    risk_status,
    revenue_at_risk / 150 AS uncovered_units,
    mean_price_home,
    uncovered_units * mean_price_home AS revenue_at_risk_home
FROM buyer_action_list
NATURAL LEFT JOIN (
    SELECT sku_id, sum(unit_price_home * fulfilled_qty) / sum(fulfilled_qty) AS mean_price_home
    FROM sales_in_home_currency NATURAL JOIN clean_sales
    WHERE unit_price_home IS NOT NULL AND fulfilled_qty > 0
    GROUP BY ALL
)
WHERE product_sk IS NOT NULL AND risk_status <> 'HEALTHY'
