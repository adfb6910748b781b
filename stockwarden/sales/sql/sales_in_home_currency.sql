WITH rates AS (
    SELECT base_currency, rate_date::DATE AS rate_day, exchange_rate::DOUBLE AS rate
    FROM precise_fx_rates
    WHERE exception_reason IS NULL AND target_currency = 'CAD' AND base_currency <> 'CAD' AND exchange_rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, rate_day
        ORDER BY record_updated_at DESC, ingestion_timestamp DESC, rate_date DESC, exchange_rate DESC
    ) = 1
)
SELECT
    order_id,
    order_line,
    sku_id,
    currency_code,
    rate_day,
    if(currency_code = 'CAD', 1, rate) AS exchange_rate,
    unit_price_foreign * exchange_rate AS unit_price_home,
    (ordered_qty * unit_price_foreign - discount_amount_foreign) * exchange_rate AS order_value_home
FROM (FROM clean_sales WHERE is_valid_record)
ASOF LEFT JOIN rates ON currency_code = base_currency AND order_timestamp::DATE >= rate_day
