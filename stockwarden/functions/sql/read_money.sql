try_cast(
    regexp_extract(replace(regexp_replace($1, '[^0-9.,-]', '', 'g'), ',', '.'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
    AS DECIMAL(38, 9)
)
