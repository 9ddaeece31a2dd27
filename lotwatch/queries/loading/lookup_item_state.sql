SELECT item_id, item_url, min_price, last_updated, market_items.name IS NOT NULL AS found
FROM item_links LEFT JOIN market_items USING (item_url)
