coalesce(
    read_local_time($1),
    read_zoned_time($1),
    try_strptime(regexp_extract(read_code($1), '^\d\d?[-/]\d\d?[-/]\d{4}$'), ['%d-%m-%Y', '%d/%m/%Y']),
    try_strptime(regexp_extract(read_code($1), '^\d\d[-/]\d\d[-/]\d{4}$'), ['%m-%d-%Y', '%m/%d/%Y']),
    make_timestamp(try_cast(regexp_extract(read_code($1), '^\d{10}$') AS BIGINT) * 1000000),
    read_spreadsheet_day($1)
)
