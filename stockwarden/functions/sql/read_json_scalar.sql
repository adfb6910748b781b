CASE WHEN json_type($1) NOT IN ('OBJECT', 'ARRAY') THEN $1 ->> '$' END
