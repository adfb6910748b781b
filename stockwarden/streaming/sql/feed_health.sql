SELECT feed, ingestion_timestamp::DATE AS ingestion_day, count(*) AS row_count,
    count(*) FILTER (NOT is_valid_record) AS invalid_rows, count(*) FILTER (lag > 86400) AS late_rows,
    max(lag) AS max_lag_seconds
FROM (
    SELECT *, floor((epoch_us(ingestion_timestamp) - epoch_us(record_updated_at)) / 1e6)::BIGINT AS lag
    FROM (
        SELECT 'raw_sales' AS feed, * FROM sales_updates
        UNION ALL BY NAME SELECT 'raw_movements' AS feed, * FROM clean_movements
        UNION ALL BY NAME SELECT 'raw_snapshots' AS feed, * FROM snapshot_updates
    )
)
GROUP BY ALL
