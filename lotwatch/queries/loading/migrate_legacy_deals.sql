-- Without deal_id, which only has to be new for the added rows.
SELECT 'current' AS source, deal_id AS source_id, * EXCLUDE (deal_id) FROM deals
UNION ALL
SELECT 'legacy', legacy_deals.*, market_items.name
FROM legacy_deals LEFT JOIN market_items USING (item_url) ANTI JOIN deals USING (item_url, deal_ts, price)
QUALIFY row_number() OVER (PARTITION BY item_url, deal_ts, price ORDER BY deal_id) = 1
