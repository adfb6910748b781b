WITH typed AS (
    SELECT
        read_id(shipment_id_raw) AS shipment_id,
        read_id(po_id_raw) AS po_id,
        read_id(tracking_id_raw) AS tracking_id,
        read_id(carrier_id_raw) AS carrier_id,
        read_time(supplier_handover_date_raw) AS supplier_handover_date,
        read_time(ship_date_raw) AS ship_date,
        read_time(expected_arrival_date_raw) AS expected_arrival_date,
        read_id(destination_warehouse_id_raw) AS destination_warehouse_id,
        read_id(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_shipments
), judged AS (
    SELECT *, CASE
        WHEN coalesce(shipment_id, '') = '' THEN 'MISSING_SHIPMENT_ID'
        WHEN coalesce(po_id, '') = '' THEN 'MISSING_PO_ID'
        WHEN coalesce(tracking_id, '') = '' THEN 'MISSING_TRACKING_ID'
        WHEN coalesce(carrier_id, '') = '' THEN 'MISSING_CARRIER_ID'
        WHEN supplier_handover_date IS NULL THEN 'MISSING_SUPPLIER_HANDOVER_DATE'
        WHEN ship_date IS NULL THEN 'MISSING_SHIP_DATE'
        WHEN expected_arrival_date IS NULL THEN 'MISSING_EXPECTED_ARRIVAL_DATE'
        WHEN coalesce(destination_warehouse_id, '') = '' THEN 'MISSING_DESTINATION_WAREHOUSE_ID'
        WHEN coalesce(source_system, '') = '' THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
        WHEN coalesce(batch_id, '') = '' THEN 'MISSING_BATCH_ID'
        WHEN expected_arrival_date < ship_date THEN 'INVALID_TIMETRAVEL_ARRIVAL'
        WHEN ship_date < supplier_handover_date THEN 'INVALID_TIMETRAVEL_SHIP_DATE'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
