SELECT product_sk, sku_id AS sku, effective_from AS since, coalesce(effective_to, 'infinity') AS until FROM dim_product
