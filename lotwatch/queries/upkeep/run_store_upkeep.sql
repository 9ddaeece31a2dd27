WITH repaired AS {{repair_row_colors}}, cleaned AS (
    SELECT item_url, row_color, enchant_level, market_items.name, repaired.name AS old_name
    FROM repaired LEFT JOIN market_items USING (item_url)
    QUALIFY deal_id = min(deal_id) OVER (PARTITION BY item_url, deal_ts, price)
)
SELECT 'colors_repaired' AS measure, count(*) AS row_count FROM repaired WHERE changed
UNION ALL SELECT 'deals_removed', (SELECT count(*) FROM deals) - count(*) FROM cleaned
UNION ALL SELECT 'deals_left', count(*) FROM cleaned
UNION ALL SELECT 'names_changed', count(*) FROM cleaned WHERE name IS DISTINCT FROM old_name
UNION ALL SELECT 'items_quarantined', count(*) FROM market_items WHERE liquidity IS NULL
UNION ALL SELECT 'items_left', count(liquidity) FROM market_items
UNION ALL SELECT 'observations_expired', (SELECT count(*) FROM price_log) - count(*) FROM {{expire_price_log}}
UNION ALL SELECT 'rare_item_rows', count(*) FROM {{rare_item_rows: cleaned}}
