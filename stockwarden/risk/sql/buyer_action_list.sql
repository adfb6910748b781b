SELECT
    product_sk, sku_id, brand, category, starting_stock, projected_stockout_date, days_until_stockout, risk_status,
    coalesce(demand, 0)::BIGINT AS forecast_30d_qty,
    ceil(greatest(forecast_30d_qty * 44 - starting_stock * 30, 0) / 30)::BIGINT AS recommended_reorder_qty,
    if(risk_status = 'HEALTHY', 0, (30 - coalesce(days_until_stockout, 0)) * forecast_30d_qty * 150 / 30)
        AS revenue_at_risk
FROM replenishment_risk
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN (SELECT product_sk, sum(predicted_sales_qty) AS demand FROM sales_forecast GROUP BY ALL) USING (product_sk)
