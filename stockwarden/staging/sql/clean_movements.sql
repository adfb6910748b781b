WITH typed AS (
    SELECT
        read_code(movement_id_raw) AS movement_id,
        read_time(movement_timestamp_raw) AS movement_timestamp,
        read_id(sku_id_raw) AS sku_id,
        read_id(from_warehouse_id_raw) AS from_warehouse_id,
        read_id(to_warehouse_id_raw) AS to_warehouse_id,
        read_code(movement_type_raw) AS movement_type,
        read_integer(quantity_raw) AS quantity,
        read_document_number(reference_id_raw) AS reference_id,
        read_document_number(transfer_id_raw) AS transfer_id,
        read_code(source_system) AS source_system,
        read_local_time(record_updated_at) AS record_updated_at,
        read_local_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_movements
), judged AS (
    SELECT *, CASE
        WHEN quantity > 0 AND movement_type IN ('SALE', 'TRANSFER_OUT', 'DAMAGE') THEN 'INVALID_POSITIVE_QUANTITY'
        WHEN quantity < 0 AND movement_type IN ('OPENING_BALANCE', 'RECEIPT', 'TRANSFER_IN', 'RETURN')
            THEN 'INVALID_NEGATIVE_QUANTITY'
        WHEN coalesce(movement_id, '') = '' THEN 'INVALID_OR_MISSING_MOVEMENT_ID'
        WHEN movement_timestamp IS NULL THEN 'INVALID_OR_MISSING_MOVEMENT_TIMESTAMP'
        WHEN sku_id IS NULL THEN 'INVALID_OR_MISSING_SKU_ID'
        WHEN movement_type IS NULL THEN 'INVALID_OR_MISSING_MOVEMENT_TYPE'
        WHEN quantity IS NULL THEN 'INVALID_OR_MISSING_QUANTITY'
        WHEN ingestion_timestamp IS NULL THEN 'INVALID_OR_MISSING_CLEAN_INGESTION_TIMESTAMP'
        WHEN batch_id IS NULL THEN 'INVALID_OR_MISSING_CLEAN_BATCH_ID'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
