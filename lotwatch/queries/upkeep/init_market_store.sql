WITH sizes (table_name, shaped_like, row_count) AS (
    SELECT 'deals', 'deals', count(*) FROM deals
    UNION ALL SELECT 'market_items', 'market_items', count(*) FROM market_items
    UNION ALL SELECT 'item_links', 'item_links', count(*) FROM item_links
    UNION ALL SELECT 'price_log', 'price_log', count(*) FROM price_log
    UNION ALL SELECT 'color_tiers', 'color_tiers', count(*) FROM color_tiers
    UNION ALL SELECT 'quarantined_items', 'market_items', 0
)
SELECT sizes.table_name, column_name, ordinal_position::INTEGER AS position,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(data_type, ' ', 1))
    END AS column_type,
    row_count
FROM sizes JOIN information_schema.columns AS described ON described.table_name = shaped_like
