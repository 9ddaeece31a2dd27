SELECT min(liquidity) AS min_liquidity, max(liquidity) AS max_liquidity,
    min(min_price) AS lowest_price, max(min_price) AS highest_price, avg(min_price) AS mean_price,
    list(min_price ORDER BY min_price NULLS FIRST)[count(*) // 2 + 1] AS median_price,
    count(*) FILTER (min_price = (SELECT min(min_price) FROM market_items)) AS cheapest_count
FROM market_items
