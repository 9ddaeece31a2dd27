SELECT *, false AS inserted FROM market_items
UNION ALL BY NAME
SELECT item_url, name, true AS inserted
FROM {{complete_cards}} ANTI JOIN market_items USING (item_url)
QUALIFY row_number() OVER (PARTITION BY item_url ORDER BY fetched_at, page_id, card_pos) = 1
