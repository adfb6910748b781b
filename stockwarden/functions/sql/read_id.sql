nullif(read_code($1), 'N/A')
