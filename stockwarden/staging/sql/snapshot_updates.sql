WITH typed AS (
    SELECT
        read_time(snapshot_date_raw) AS snapshot_date,
        read_id(warehouse_id_raw) AS warehouse_id,
        read_id(sku_id_raw) AS sku_id,
        read_integer(on_hand_qty_raw) AS on_hand_qty,
        read_integer(reserved_qty_raw) AS reserved_qty,
        read_integer(damaged_qty_raw) AS damaged_qty,
        read_id(source_timestamp_raw) AS source_timestamp,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_snapshots
), judged AS (
    SELECT *, CASE
        WHEN snapshot_date IS NULL THEN 'MISSING_SNAPSHOT_DATE'
        WHEN coalesce(warehouse_id, '') = '' THEN 'MISSING_WAREHOUSE_ID'
        WHEN coalesce(sku_id, '') = '' THEN 'MISSING_SKU_ID'
        WHEN on_hand_qty IS NULL THEN 'INVALID_ON_HAND_QUANTITY'
        WHEN reserved_qty IS NULL THEN 'INVALID_RESERVED_QUANTITY'
        WHEN damaged_qty IS NULL THEN 'INVALID_DAMAGED_QUANTITY'
        WHEN source_timestamp IS NULL THEN 'MISSING_SOURCE_TIMESTAMP'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN batch_id IS NULL THEN 'MISSING_BATCH_ID'
        WHEN on_hand_qty < 0 THEN 'NEGATIVE_ON_HAND_QTY'
        WHEN reserved_qty < 0 THEN 'NEGATIVE_RESERVED_QTY'
        WHEN damaged_qty < 0 THEN 'NEGATIVE_DAMAGED_QTY'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
