WITH typed AS (
    SELECT
        read_code(order_id_raw) AS order_id,
        read_integer(order_line_raw) AS order_line,
        read_us_time(event_timestamp_raw) AS event_timestamp,
        read_code(warehouse_id_raw) AS warehouse_id,
        read_code(event_type_raw) AS event_type,
        read_integer(qty_raw) AS qty,
        read_code(source_system) AS source_system,
        read_us_time(record_updated_at) AS record_updated_at,
        read_us_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_fulfillments
), judged AS (
    SELECT *, CASE
        WHEN coalesce(order_id, '') = '' THEN 'MISSING_ORDER_ID'
        WHEN order_line IS NULL THEN 'INVALID_ORDER_LINE'
        WHEN qty IS NULL THEN 'INVALID_QUANTITY'
        WHEN event_timestamp IS NULL THEN 'MISSING_EVENT_TIMESTAMP'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
