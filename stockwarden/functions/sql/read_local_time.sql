try_strptime(
    replace(regexp_extract(read_code($1), '^\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?(\.\d{1,6})?)?$'), 'T', ' '),
    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d']
)
