WITH typed AS (
    SELECT
        read_id(receipt_id_raw) AS receipt_id,
        read_id(po_id_raw) AS po_id,
        read_id(sku_id_raw) AS sku_id,
        read_id(warehouse_id_raw) AS warehouse_id,
        read_time(actual_receipt_date_raw) AS actual_receipt_date,
        read_time(putaway_date_raw) AS putaway_date,
        read_integer(received_qty_raw) AS received_qty,
        read_integer(rejected_qty_raw) AS rejected_qty,
        read_code(wms_bin_location_raw) AS wms_bin_location,
        read_code(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_receipts
), latest AS (
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id, sku_id
        ORDER BY record_updated_at DESC, ingestion_timestamp DESC, po_id DESC, warehouse_id DESC,
            actual_receipt_date DESC, putaway_date DESC, received_qty DESC, rejected_qty DESC, wms_bin_location DESC,
            source_system DESC, batch_id DESC
    ) = 1
)
SELECT
    *,
    CASE
        WHEN coalesce(receipt_id, '') = '' THEN 'MISSING_RECEIPT_ID'
        WHEN coalesce(po_id, '') = '' THEN 'MISSING_PO_ID'
        WHEN coalesce(sku_id, '') = '' THEN 'MISSING_SKU_ID'
        WHEN coalesce(warehouse_id, '') = '' THEN 'MISSING_WAREHOUSE_ID'
        WHEN actual_receipt_date IS NULL THEN 'MISSING_ACTUAL_RECEIPT_DATE'
        WHEN putaway_date IS NULL THEN 'MISSING_PUTAWAY_DATE'
        WHEN received_qty IS NULL THEN 'INVALID_RECEIVED_QUANTITY'
        WHEN rejected_qty IS NULL THEN 'INVALID_REJECTED_QUANTITY'
        WHEN coalesce(wms_bin_location, '') = '' THEN 'MISSING_WMS_BIN_LOCATION'
        WHEN coalesce(source_system, '') = '' THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN coalesce(batch_id, '') = '' THEN 'MISSING_BATCH_ID'
    END AS missing_field
FROM latest
