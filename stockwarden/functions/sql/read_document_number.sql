if(read_id($1) <> '', read_stripped($1), NULL)
