WITH sold AS (
    SELECT product_sk, order_timestamp::DATE AS sale_date, sum(fulfilled_qty)::BIGINT AS quantity
    FROM fact_sales
    WHERE product_sk IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT product_sk, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold
    GROUP BY product_sk
)
SELECT product_sk, sale_date, coalesce(quantity, 0) AS units, quantity IS NULL AS is_filled
FROM days NATURAL LEFT JOIN sold
