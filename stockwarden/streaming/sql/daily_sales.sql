SELECT product_sk, order_timestamp::DATE AS sale_date, count(*) AS order_lines, sum(fulfilled_qty)::BIGINT AS units
FROM fact_sales
GROUP BY ALL
