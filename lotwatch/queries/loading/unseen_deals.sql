-- The first showing of each sale in @input that reaches its item's mark and is not stored.
SELECT item_url, deal_ts, quantity, price, enchant_level, row_color, page_id
FROM @input LEFT JOIN {{latest_deal_time}} USING (item_url) ANTI JOIN deals USING (item_url, deal_ts, price)
WHERE item_mark IS NULL OR deal_ts >= item_mark
QUALIFY row_number() OVER (PARTITION BY item_url, deal_ts, price ORDER BY fetched_at, page_id, row_pos) = 1
