SELECT *
FROM (
    SELECT carrier_id, tracking_id, max(ship_date) AS ship_date, max(expected_arrival_date) AS expected_at
    FROM dedupe_latest
    WHERE is_valid_record
    GROUP BY ALL
)
NATURAL LEFT JOIN shipment_milestones
