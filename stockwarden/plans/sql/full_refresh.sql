SELECT
    (SELECT min(as_of) FROM forecast_calendar) AS as_of_date,
    (SELECT count(*) FROM sales_forecast) AS forecast_rows,
    (SELECT count(*) FROM fact_daily_depletion) AS depletion_rows,
    count(*) AS products,
    count(*) FILTER (risk_status <> 'HEALTHY') AS products_needing_action,
    coalesce(sum(recommended_reorder_qty), 0)::BIGINT AS recommended_reorder_qty,
    coalesce(sum(revenue_at_risk), 0) AS revenue_at_risk
FROM buyer_action_list
