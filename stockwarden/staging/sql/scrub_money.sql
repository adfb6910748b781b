SELECT raw_text, count(*) AS value_count, read_money(raw_text) AS amount
FROM (
    SELECT unit_price_foreign_raw AS raw_text FROM raw_sales
    UNION ALL SELECT discount_amount_foreign_raw FROM raw_sales
    UNION ALL SELECT unit_cost_foreign_raw FROM raw_purchase_orders
)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
