coalesce(
    read_local_time($1),
    read_zoned_time($1),
    try_strptime(
        regexp_extract(read_code($1), '^\d\d?[-/]\d\d?[-/]\d{4}( \d\d?:\d\d?:\d\d? [AP]M)?$'),
        ['%m/%d/%Y', '%d/%m/%Y', '%m-%d-%Y', '%d-%m-%Y', '%m/%d/%Y %I:%M:%S %p']
    ),
    CASE WHEN read_integer($1) BETWEEN 1000000000 AND 2000000000 THEN make_timestamp(read_integer($1) * 1000000) END,
    read_spreadsheet_day($1)
)
