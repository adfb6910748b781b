SELECT
    product_sk,
    sku_id,
    effective_from AS valid_from,
    CASE WHEN next_from IS NOT NULL THEN next_from WHEN effective_to >= effective_from THEN effective_to END
        AS valid_to,
    CASE
        WHEN valid_to IS NOT DISTINCT FROM effective_to THEN 'NONE'
        WHEN effective_to IS NULL THEN 'CLOSED'
        WHEN valid_to IS NULL THEN 'OPENED'
        ELSE 'EXTENDED'
    END AS repair
FROM (
    SELECT *, lead(effective_from) OVER (PARTITION BY sku_id ORDER BY effective_from) AS next_from
    FROM dim_product
    WHERE effective_from IS NOT NULL
)
