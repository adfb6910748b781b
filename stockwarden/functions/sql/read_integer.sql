try_cast(regexp_extract(read_stripped($1), '^[+-]?[0-9]+$') AS BIGINT)
