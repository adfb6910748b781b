SELECT
    (row_number() OVER (ORDER BY revenue DESC, sku_id))::INTEGER AS risk_rank,
    sku_id,
    revenue AS revenue_at_risk,
    revenue / (SELECT sum(revenue_at_risk) FROM buyer_action_list) AS share_of_total
FROM (SELECT sku_id, sum(revenue_at_risk) AS revenue FROM buyer_action_list GROUP BY ALL)
WHERE sku_id IS NOT NULL AND revenue > 0
QUALIFY risk_rank <= 10
