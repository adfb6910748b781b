SELECT raw_text, row_count, read_time(raw_text) AS parsed_at
FROM (SELECT order_timestamp_raw AS raw_text, count(*) AS row_count FROM raw_sales GROUP BY ALL)
WHERE raw_text IS NOT NULL
