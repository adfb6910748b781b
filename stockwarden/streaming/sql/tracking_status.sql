SELECT tracking_id, count(*) OVER (PARTITION BY tracking_id) AS milestones, event_name AS last_event,
    location AS last_location, event_timestamp AS last_event_at, delivery_status,
    customs_hold_at IS NOT NULL AND coalesce(customs_seconds, -1) < 0 AS held_in_customs
FROM fact_telemetry JOIN shipment_milestones USING (tracking_id)
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY event_timestamp DESC, event_name DESC) = 1
