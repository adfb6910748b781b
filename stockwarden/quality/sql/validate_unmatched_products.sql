SELECT
    table_name,
    fact_rows - matched_rows AS facts_without_product_sk,
    count(happened_at) AS unknown_sku,
    facts_without_product_sk - unknown_sku AS outside_versions
FROM fact_counts NATURAL LEFT JOIN (FROM product_events ANTI JOIN dim_product USING (sku_id))
GROUP BY table_name, fact_rows, matched_rows
