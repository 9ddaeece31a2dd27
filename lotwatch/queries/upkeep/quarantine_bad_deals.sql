SELECT *,
    deal_ts IN (TIMESTAMPTZ '1970-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00') AS placeholder_time,
    price <= 0 AS bad_price, quantity <= 0 AS bad_quantity,
    item_url NOT IN (SELECT item_url FROM market_items) AS unknown_item
FROM deals
WHERE placeholder_time OR bad_price OR bad_quantity OR item_url NOT IN (SELECT item_url FROM market_items)
