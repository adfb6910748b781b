nullif(read_code($1), '')
