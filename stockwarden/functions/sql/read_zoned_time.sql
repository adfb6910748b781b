make_timestamp(epoch_us(try_strptime(
    replace(replace(regexp_extract(read_code($1), '^\d{4}-.*\d(Z|[+-]\d\d:\d\d)$'), 'T', ' '), 'Z', '+00:00'),
    ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']
)))
