SELECT * FROM {{rare_item_rows: deals}} ORDER BY item_type DESC, value DESC, name NULLS FIRST, item_url
