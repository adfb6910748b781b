WITH commonest AS (
    SELECT exception_reason, sum(rows_quarantined)::BIGINT AS held
    FROM validate_quarantine_reasons
    GROUP BY ALL
    ORDER BY held DESC, exception_reason
    LIMIT 1
)
SELECT
    sum(clean_rows)::BIGINT AS clean_rows,
    sum(quarantined_rows)::BIGINT AS quarantined_rows,
    sum(quarantined_rows) / nullif(sum(clean_rows), 0) AS quarantined_share,
    (SELECT exception_reason FROM commonest) AS top_reason,
    (SELECT held FROM commonest) AS top_reason_rows,
    (SELECT count(*) FROM recon_inventory WHERE discrepancy_status = 'FALSE_STOCK') AS false_stock_pairs,
    (SELECT coalesce(sum(discrepancy_qty), 0)::BIGINT FROM recon_inventory) AS net_discrepancy_qty,
    (SELECT coalesce(sum(abs(discrepancy_qty)), 0)::BIGINT FROM recon_inventory) AS absolute_discrepancy_qty,
    (SELECT count(*) FROM recon_lead_times WHERE fulfillment_status = 'SUPPLIER_LATE') AS supplier_late_lines,
    (SELECT count(*) FROM recon_lead_times WHERE fulfillment_status = 'CARRIER_LATE') AS carrier_late_lines
FROM build_staging_layer
