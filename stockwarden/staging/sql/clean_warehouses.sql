WITH typed AS (
    SELECT
        read_code(warehouse_id_raw) AS warehouse_id,
        read_code(warehouse_name_raw) AS warehouse_name,
        read_code(region_raw) AS region,
        read_code(timezone_raw) AS timezone,
        read_integer(capacity_units_raw) AS capacity_units,
        read_flag(active_flag_raw) AS active_flag,
        read_code(source_system) AS source_system,
        read_time(record_updated_at) AS record_updated_at,
        read_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_site_master
    WHERE extract_name = 'warehouses'
), judged AS (
    SELECT *, CASE
        WHEN coalesce(warehouse_id, '') = '' THEN 'MISSING_WAREHOUSE_ID'
        WHEN coalesce(warehouse_name, '') = '' THEN 'MISSING_WAREHOUSE_NAME'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid_record, reason AS exception_reason FROM judged
