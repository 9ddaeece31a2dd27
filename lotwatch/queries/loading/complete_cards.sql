SELECT * FROM {{extract_catalog}} WHERE item_id IS NOT NULL AND name IS NOT NULL
