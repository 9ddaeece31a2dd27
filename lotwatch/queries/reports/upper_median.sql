SELECT 'min_price' AS measure, median_price AS median FROM {{catalog_stats}}
UNION ALL
SELECT 'liquidity', list(liquidity ORDER BY liquidity NULLS FIRST)[count(*) // 2 + 1] FROM market_items
