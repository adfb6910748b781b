SELECT product_sk, line.* EXCLUDE (
    sku_id, source_system, record_updated_at, ingestion_timestamp, batch_id, is_valid_record, exception_reason
)
FROM clean_purchase_orders AS line
LEFT JOIN product_periods ON sku = sku_id AND since <= po_date AND po_date < until
WHERE is_valid_record
