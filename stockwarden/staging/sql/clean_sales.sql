SELECT *
FROM sales_updates
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_line
    ORDER BY record_updated_at DESC, ingestion_timestamp DESC, order_timestamp DESC, sku_id DESC,
        warehouse_id DESC, ordered_qty DESC, fulfilled_qty DESC, unit_price_foreign DESC,
        discount_amount_foreign DESC, currency_code DESC, status DESC, cancel_reason DESC,
        customer_promised_delivery_date DESC, source_system DESC, batch_id DESC
) = 1
