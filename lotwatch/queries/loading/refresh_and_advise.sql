WITH items AS {{refresh_market}}, recent AS (
    SELECT item_url, quantity, price / quantity AS unit_price
    FROM (SELECT * FROM deals UNION ALL BY NAME SELECT * FROM {{refreshed_deals}})
    WHERE deal_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND quantity <> 0
)
SELECT advice.*, refreshed, new_deals FROM {{advice_for_watched_items: items}} AS advice JOIN items USING (item_url)
