SELECT
    supplier_id,
    supplier_name,
    count(*) AS order_lines,
    count(*) FILTER (fulfillment_status IN ('PENDING_SHIPMENT', 'IN_TRANSIT')) AS open_lines,
    count(*) FILTER (fulfillment_status = 'SHORT_SHIPPED') AS short_lines,
    count(*) FILTER (fulfillment_status = 'SUPPLIER_LATE') AS supplier_late_lines,
    count(*) FILTER (fulfillment_status = 'CARRIER_LATE') AS carrier_late_lines,
    count(*) FILTER (fulfillment_status = 'ON_TIME') AS on_time_lines,
    on_time_lines / nullif(order_lines - open_lines, 0) AS on_time_share,
    avg(supplier_delay_days) AS mean_supplier_delay_days
FROM order_line_outcomes
NATURAL LEFT JOIN (SELECT supplier_id, min(supplier_name) AS supplier_name FROM dim_supplier GROUP BY ALL)
WHERE status <> 'CANCELLED'
GROUP BY supplier_id, supplier_name
