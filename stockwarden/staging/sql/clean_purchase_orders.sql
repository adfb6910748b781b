WITH typed AS (
    SELECT
        read_id(po_id_raw) AS po_id,
        read_integer(po_line_raw) AS po_line,
        read_time(po_date_raw) AS po_date,
        read_code(supplier_id_raw) AS supplier_id,
        read_id(sku_id_raw) AS sku_id,
        read_id(warehouse_id_raw) AS warehouse_id,
        read_integer(ordered_qty_raw) AS ordered_qty,
        read_money(unit_cost_foreign_raw) AS unit_cost_foreign,
        read_code(currency_code_raw) AS currency_code,
        read_time(expected_delivery_date_raw) AS expected_delivery_date,
        read_time(supplier_promised_ship_date_raw) AS supplier_promised_ship_date,
        read_code(status_raw) AS status,
        read_code(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_purchase_orders
), latest AS (
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY po_id, po_line
        ORDER BY record_updated_at DESC, ingestion_timestamp DESC, po_date DESC, supplier_id DESC, sku_id DESC,
            warehouse_id DESC, ordered_qty DESC, unit_cost_foreign DESC, currency_code DESC,
            expected_delivery_date DESC, supplier_promised_ship_date DESC, status DESC, source_system DESC,
            batch_id DESC
    ) = 1
), judged AS (
    SELECT *, CASE
        WHEN coalesce(po_id, '') = '' THEN 'MISSING_PO_ID'
        WHEN po_line IS NULL THEN 'INVALID_PO_LINE'
        WHEN po_date IS NULL THEN 'MISSING_PO_DATE'
        WHEN coalesce(supplier_id, '') = '' THEN 'MISSING_SUPPLIER_ID'
        WHEN coalesce(sku_id, '') = '' THEN 'MISSING_SKU_ID'
        WHEN coalesce(warehouse_id, '') = '' THEN 'MISSING_WAREHOUSE_ID'
        WHEN ordered_qty IS NULL THEN 'INVALID_ORDERED_QUANTITY'
        WHEN unit_cost_foreign IS NULL THEN 'INVALID_UNIT_COST'
        WHEN coalesce(currency_code, '') = '' THEN 'MISSING_CURRENCY_CODE'
        WHEN expected_delivery_date IS NULL THEN 'MISSING_EXPECTED_DELIVERY_DATE'
        WHEN supplier_promised_ship_date IS NULL THEN 'MISSING_PROMISED_SHIP_DATE'
        WHEN coalesce(status, '') = '' THEN 'MISSING_STATUS'
        WHEN coalesce(source_system, '') = '' THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN coalesce(batch_id, '') = '' THEN 'MISSING_BATCH_ID'
    END AS reason
    FROM latest
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
