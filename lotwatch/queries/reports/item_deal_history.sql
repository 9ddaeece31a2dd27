SELECT market_items.name, item_url, deal_ts, price, quantity
FROM market_items LEFT JOIN deals USING (item_url)
WHERE market_items.name = 'Янтарный предохранитель'
ORDER BY deal_ts DESC NULLS LAST, deal_id
