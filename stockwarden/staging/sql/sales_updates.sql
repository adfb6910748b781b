WITH typed AS (
    SELECT
        read_id(order_id_raw) AS order_id,
        read_integer(order_line_raw) AS order_line,
        read_time(order_timestamp_raw) AS order_timestamp,
        read_id(sku_id_raw) AS sku_id,
        read_id(warehouse_id_raw) AS warehouse_id,
        read_integer(ordered_qty_raw) AS ordered_qty,
        read_integer(fulfilled_qty_raw) AS fulfilled_qty,
        read_money(unit_price_foreign_raw) AS unit_price_foreign,
        read_money(discount_amount_foreign_raw) AS discount_amount_foreign,
        read_code(currency_code_raw) AS currency_code,
        read_code(status_raw) AS status,
        read_note(cancel_reason_raw) AS cancel_reason,
        read_time(customer_promised_delivery_date_raw) AS customer_promised_delivery_date,
        read_code(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_sales
), judged AS (
    SELECT *, CASE
        WHEN coalesce(order_id, '') = '' THEN 'MISSING_ORDER_ID'
        WHEN order_line IS NULL THEN 'INVALID_ORDER_LINE'
        WHEN order_timestamp IS NULL THEN 'MISSING_ORDER_TIMESTAMP'
        WHEN coalesce(sku_id, '') = '' THEN 'MISSING_SKU_ID'
        WHEN warehouse_id = '' THEN 'MISSING_WAREHOUSE_ID'
        WHEN ordered_qty IS NULL THEN 'INVALID_ORDERED_QUANTITY'
        WHEN fulfilled_qty IS NULL THEN 'INVALID_FULFILLED_QUANTITY'
        WHEN unit_price_foreign IS NULL THEN 'INVALID_UNIT_PRICE'
        WHEN discount_amount_foreign IS NULL THEN 'INVALID_DISCOUNT_AMOUNT'
        WHEN coalesce(currency_code, '') = '' THEN 'MISSING_CURRENCY_CODE'
        WHEN coalesce(status, '') = '' THEN 'MISSING_STATUS'
        WHEN customer_promised_delivery_date IS NULL THEN 'MISSING_CUSTOMER_PROMISED_DELIVERY_DATE'
        WHEN coalesce(source_system, '') = '' THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN coalesce(batch_id, '') = '' THEN 'MISSING_BATCH_ID'
        WHEN status = 'CANCELLED' AND fulfilled_qty > 0 THEN 'INVALID_FULFILLED_CANCELLED_ORDER'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
