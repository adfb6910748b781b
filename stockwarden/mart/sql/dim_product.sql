SELECT
    md5(sku_id || '|' || regexp_replace(strftime(effective_from, '%Y-%m-%d %H:%M:%S.%f'), '(\.000)?000$', '') || '+00')
        AS product_sk,
    sku_id, category, brand, pack_size, product_status, effective_from, effective_to, is_current
FROM clean_product
WHERE is_valid_record
