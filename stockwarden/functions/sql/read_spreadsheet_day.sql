CASE WHEN read_decimal($1) BETWEEN 30000 AND 60000
    THEN TIMESTAMP '1899-12-30' + to_seconds(round(read_decimal($1) * 86400)::BIGINT)
END
