SELECT as_of, step, as_of + step::INTEGER AS forecast_date
FROM (SELECT as_of, unnest(range(1, 31)) AS step FROM (SELECT max(order_timestamp)::DATE AS as_of FROM fact_sales))
