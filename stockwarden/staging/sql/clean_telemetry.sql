WITH calls AS (
    SELECT *, if(json_valid(carrier_payload_raw), carrier_payload_raw, '{}')::JSON AS payload FROM raw_telemetry
), elements AS (
    SELECT
        *,
        payload -> '$.status' AS status,
        unnest(if(json_array_length(payload, '$.events') > 0, payload -> '$.events[*]', [NULL])) AS element
    FROM calls
), fields AS (
    SELECT
        *,
        read_json_scalar(status) AS status_text,
        element -> '$.event' AS name,
        element -> '$.location' AS place,
        element -> '$.exception_code' AS code,
        element ->> '$.epoch_time' AS seconds
    FROM elements
), typed AS (
    SELECT
        read_id(tracking_id_raw) AS tracking_id,
        read_id(shipment_id_raw) AS shipment_id,
        read_code(status_text) AS delivery_status,
        read_json_scalar(name) AS event_name,
        read_json_scalar(place) AS location,
        read_json_scalar(code) AS exception_code,
        CASE WHEN read_integer(seconds) BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(read_integer(seconds) * 1000000)
        END AS event_timestamp,
        read_id(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM fields
)
SELECT
    *,
    tracking_id IS NOT NULL AND event_timestamp IS NOT NULL AS is_valid_record,
    if(tracking_id IS NULL, 'MISSING_TRACKING_ID', if(event_timestamp IS NULL, 'MISSING_EVENT_TIMESTAMP', NULL))
        AS exception_reason
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY tracking_id, event_name
    ORDER BY record_updated_at DESC, event_timestamp DESC, ingestion_timestamp DESC, shipment_id DESC,
        delivery_status DESC, location DESC, exception_code DESC, source_system DESC, batch_id DESC
) = 1
