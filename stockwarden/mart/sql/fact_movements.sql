SELECT product_sk, movement.* EXCLUDE (
    sku_id, source_system, record_updated_at, ingestion_timestamp, batch_id, is_valid_record, exception_reason
)
FROM clean_movements AS movement
LEFT JOIN product_periods ON sku = sku_id AND since <= movement_timestamp AND movement_timestamp < until
WHERE is_valid_record
