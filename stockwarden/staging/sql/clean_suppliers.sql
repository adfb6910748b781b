WITH typed AS (
    SELECT
        read_id(supplier_id_raw) AS supplier_id,
        read_id(supplier_name_raw) AS supplier_name,
        read_id(country_raw) AS country,
        read_code(timezone_raw) AS timezone,
        read_code(status_raw) AS status,
        read_code(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_site_master
    WHERE extract_name = 'suppliers'
), judged AS (
    SELECT *, CASE
        WHEN coalesce(supplier_id, '') = '' THEN 'MISSING_SUPPLIER_ID'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
