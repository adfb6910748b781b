SELECT * REPLACE (round(exchange_rate, 2)::DOUBLE AS exchange_rate) FROM precise_fx_rates
