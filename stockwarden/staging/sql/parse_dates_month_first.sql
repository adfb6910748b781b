SELECT
    raw_text,
    row_count,
    read_us_time(raw_text) AS parsed_at,
    coalesce(parsed_at <> read_time(raw_text), false) AS differs
FROM (SELECT event_timestamp_raw AS raw_text, count(*) AS row_count FROM raw_fulfillments GROUP BY ALL)
WHERE raw_text IS NOT NULL
