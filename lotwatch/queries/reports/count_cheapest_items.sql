SELECT 'min_price' AS measure, cheapest_count FROM {{catalog_stats}}
UNION ALL
SELECT 'liquidity', count(*) FILTER (liquidity = lowest)
FROM (SELECT liquidity, min(liquidity) OVER () AS lowest FROM market_items)
