SELECT
    carrier_id,
    date_trunc('month', ship_date)::DATE AS ship_month,
    count(*) AS trips,
    count(docked_at) AS delivered,
    count(*) FILTER (docked_at::DATE > expected_at::DATE) AS late,
    count(customs_hold_at) AS customs_holds,
    late / nullif(delivered, 0) AS late_share,
    avg(transit_seconds / 3600) AS mean_transit_hours
FROM carrier_trips
GROUP BY carrier_id, ship_month
