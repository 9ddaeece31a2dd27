SELECT 'deals' AS table_name, column_name, nullif(total_rows, 0) - filled AS null_count, total_rows
FROM (SELECT count(COLUMNS(*)), count(*) AS total_rows FROM deals)
UNPIVOT (filled FOR column_name IN (deal_id, item_url, deal_ts, quantity, price, enchant_level, row_color, name))
UNION ALL
SELECT 'market_items', column_name, nullif(total_rows, 0) - filled, total_rows
FROM (SELECT count(COLUMNS(*)), count(*) AS total_rows FROM market_items)
UNPIVOT (filled FOR column_name IN (item_url, min_price, name))
