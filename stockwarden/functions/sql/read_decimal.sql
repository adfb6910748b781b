try_cast(regexp_extract(read_code($1), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(E[+-]?[0-9]+)?$') AS DECIMAL(38, 9))
