WITH typed AS (
    SELECT
        read_time(rate_date_raw) AS rate_date,
        read_code(base_currency_raw) AS base_currency,
        read_code(target_currency_raw) AS target_currency,
        read_decimal(exchange_rate_raw) AS exchange_rate,
        read_code(source_system) AS source_system,
        read_local_time(record_updated_at) AS record_updated_at,
        read_local_time(ingestion_timestamp) AS ingestion_timestamp,
        read_batch(batch_id) AS batch_id
    FROM raw_fx_rates
), judged AS (
    SELECT *, CASE
        WHEN rate_date IS NULL THEN 'INVALID_OR_MISSING_RATE_DATE'
        WHEN coalesce(base_currency, '') = '' THEN 'MISSING_BASE_CURRENCY'
        WHEN coalesce(target_currency, '') = '' THEN 'MISSING_TARGET_CURRENCY'
        WHEN exchange_rate IS NULL THEN 'INVALID_OR_MISSING_EXCHANGE_RATE'
        WHEN coalesce(source_system, '') = '' THEN 'MISSING_SOURCE_SYSTEM'
        WHEN record_updated_at IS NULL THEN 'MISSING_RECORD_UPDATED_AT'
        WHEN ingestion_timestamp IS NULL THEN 'MISSING_INGESTION_TIMESTAMP'
    END AS reason
    FROM typed
)
SELECT * EXCLUDE (reason), (
    rate_date || base_currency || target_currency || exchange_rate || source_system
    || record_updated_at || ingestion_timestamp
) IS NOT NULL AS is_valid_record, reason AS exception_reason FROM judged
