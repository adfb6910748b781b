SELECT
    sku_id,
    effective_from,
    effective_to,
    lead(effective_from) OVER (PARTITION BY sku_id ORDER BY effective_from NULLS FIRST) AS next_from
FROM dim_product
QUALIFY coalesce(effective_to, 'infinity') >= next_from
