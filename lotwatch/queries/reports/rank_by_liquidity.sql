SELECT row_number() OVER (ORDER BY liquidity DESC NULLS LAST, item_url) AS position, *
FROM market_items
ORDER BY position
