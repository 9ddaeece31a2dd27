SELECT item_url, name, value AS color_count FROM {{rare_item_rows: deals}} WHERE item_type = 'MultiColor'
