SELECT supplier_id, supplier_name, country, timezone, status FROM clean_suppliers WHERE is_valid_record
