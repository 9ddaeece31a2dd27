SELECT item_url, name, value::INTEGER AS max_enchant FROM {{rare_item_rows: deals}} WHERE item_type = 'HighEnchant'
