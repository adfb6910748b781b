SELECT * EXCLUDE (source_system, record_updated_at, ingestion_timestamp, batch_id, is_valid_record, exception_reason)
FROM clean_telemetry
WHERE is_valid_record
