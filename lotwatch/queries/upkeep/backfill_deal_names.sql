SELECT deals.* EXCLUDE (name), market_items.name FROM deals LEFT JOIN market_items USING (item_url)
