upper(read_stripped($1))
