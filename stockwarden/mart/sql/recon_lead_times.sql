SELECT * EXCLUDE (supplier_id, status) FROM order_line_outcomes
