SELECT
    tracking_id,
    min(event_timestamp) FILTER (event_name = 'PO_CONFIRMED') AS confirmed_at,
    min(event_timestamp) FILTER (event_name = 'SUPPLIER_HANDOVER') AS handover_at,
    min(event_timestamp) FILTER (event_name = 'CUSTOMS_HOLD') AS customs_hold_at,
    min(event_timestamp) FILTER (event_name = 'CUSTOMS_CLEARED') AS customs_cleared_at,
    min(event_timestamp) FILTER (event_name = 'DESTINATION_ARRIVAL') AS arrived_at,
    min(event_timestamp) FILTER (event_name = 'DOCK_RECEIVED') AS docked_at,
    date_diff('second', handover_at, docked_at) AS transit_seconds,
    date_diff('second', customs_hold_at, customs_cleared_at) AS customs_seconds,
    count(nullif(nullif(exception_code, ''), 'NONE')) AS exceptions
FROM fact_telemetry
WHERE tracking_id <> ''
GROUP BY tracking_id
