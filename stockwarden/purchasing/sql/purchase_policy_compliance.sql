SELECT
    po_id,
    po_line,
    effective_from AS terms_from,
    ordered_qty < moq AS below_moq,
    if(line.currency_code = terms.currency_code, line.unit_cost_foreign - terms.unit_cost_foreign, NULL)
        AS unit_cost_excess,
    supplier_promised_ship_date::DATE - po_date::DATE - lead_time_days AS extra_lead_days
FROM clean_purchase_orders AS line
LEFT JOIN clean_policy AS terms
    ON line.supplier_id = terms.supplier_id AND line.sku_id = terms.sku_id AND line.warehouse_id = terms.warehouse_id
    AND effective_from <= po_date AND po_date < coalesce(effective_to, 'infinity')
WHERE is_valid_record
QUALIFY row_number() OVER (PARTITION BY po_id, po_line ORDER BY effective_from DESC) = 1
