SELECT *, if(liquidity IS NULL, 'quarantined', 'active') AS location FROM market_items
