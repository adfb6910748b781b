SELECT
    risk_status,
    count(*) AS products,
    count(DISTINCT sku_id) AS skus,
    count(*) / (SELECT count(*) FROM buyer_action_list) AS product_share,
    sum(forecast_30d_qty)::BIGINT AS forecast_30d_qty,
    sum(recommended_reorder_qty)::BIGINT AS recommended_reorder_qty,
    sum(revenue_at_risk) AS revenue_at_risk
FROM (FROM buyer_action_list UNION ALL SELECT * REPLACE ('ALL' AS risk_status) FROM buyer_action_list)
GROUP BY risk_status
