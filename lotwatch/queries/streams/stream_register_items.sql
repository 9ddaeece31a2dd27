SELECT item_url, name, page_id, fetched_at
FROM {{complete_cards}} ANTI JOIN market_items USING (item_url)
QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY page_id, card_pos) = 1
