SELECT product_sk, line.* EXCLUDE (
    sku_id, source_system, record_updated_at, ingestion_timestamp, batch_id, is_valid_record, exception_reason
)
FROM clean_sales AS line
LEFT JOIN product_periods ON sku = sku_id AND since <= order_timestamp AND order_timestamp < until
WHERE is_valid_record
