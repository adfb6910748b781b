SELECT product_sk, receipt.* EXCLUDE (
    sku_id, source_system, record_updated_at, ingestion_timestamp, batch_id, is_valid_record, exception_reason
)
FROM clean_receipts AS receipt
LEFT JOIN product_periods ON sku = sku_id AND since <= actual_receipt_date AND actual_receipt_date < until
WHERE is_valid_record
