nullif(regexp_extract($1, '^[^_]*_[^_]*'), '')
