SELECT
    table_name,
    count(happened_at) AS valid_clean_rows,
    fact_rows,
    fact_rows - valid_clean_rows AS extra_rows,
    extra_rows = 0 AS passed
FROM fact_counts NATURAL LEFT JOIN product_events
GROUP BY table_name, fact_rows
