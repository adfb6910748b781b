CASE read_code($1) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END
